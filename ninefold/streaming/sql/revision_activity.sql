SELECT
    state, issued_at::DATE AS issue_date, count(*) AS revision_count,
    count(*) FILTER (change_kind = 'withdraw') AS withdrawal_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 168 * 3600 * 1000000::BIGINT) AS late_count
FROM (SELECT DISTINCT * FROM county_death_revisions WHERE state IS NOT NULL)
GROUP BY state, issue_date
