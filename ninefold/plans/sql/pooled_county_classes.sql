SELECT
    *,
    ntile(3) OVER (PARTITION BY state ORDER BY unemployment_percent, county) || '.'
        || ntile(3) OVER (PARTITION BY state ORDER BY suicide_percent, county) AS bimode
FROM (
    SELECT
        state, county, count(DISTINCT year)::INT AS year_count,
        sum(suicides)::BIGINT AS suicides, sum(population)::BIGINT AS person_years,
        100 * (sum(suicides)::DOUBLE / sum(population)::DOUBLE) AS suicide_percent,
        round(avg(unemployment_percent), 9) AS unemployment_percent
    FROM county_suicide_rates
    WHERE suicides IS NOT NULL AND unemployment_percent IS NOT NULL AND population > 0
    GROUP BY state, county
)
