WITH centred AS (
    SELECT *, suicides / population AS r, sum(suicides) OVER peers / sum(population) OVER peers AS m
    FROM county_suicide_rates
    WHERE suicides >= 0 AND population > 0
    WINDOW peers AS (PARTITION BY state, year)
), spread AS (
    SELECT
        *,
        greatest(
            0, sum(population * (r - m) ** 2) OVER peers / sum(population) OVER peers - m / avg(population) OVER peers
        ) AS v
    FROM centred
    WINDOW peers AS (PARTITION BY state, year)
)
SELECT
    state, county, year, suicides, population, suicide_percent,
    100 * (m + if(v = 0, 0, v / (v + m / population)) * (r - m)) AS smoothed_percent
FROM spread
