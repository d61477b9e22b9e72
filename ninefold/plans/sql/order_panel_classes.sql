SELECT
    *,
    100 * (rate_percent / nullif(indicator_percent, 0)) AS ratio_percent,
    ntile(3) OVER (PARTITION BY year ORDER BY indicator_percent, area) || '.'
        || ntile(3) OVER (PARTITION BY year ORDER BY rate_percent, area) AS bimode
FROM (
    SELECT
        n_name AS area,
        year(o_orderdate)::INT AS year,
        count(*) AS population,
        count(*) FILTER (o_orderpriority = '1-URGENT') AS event_count,
        100 * (event_count / count(*)) AS rate_percent,
        100 * (count(*) FILTER (o_orderstatus = 'P') / count(*)) AS indicator_percent
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE year(o_orderdate) BETWEEN 1996 AND 2000
    GROUP BY 1, 2
)
