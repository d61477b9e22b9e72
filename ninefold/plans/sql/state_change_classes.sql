SELECT
    * EXCLUDE (copy_number),
    ntile(3) OVER (
        PARTITION BY year_from
        ORDER BY unemployment_percent_diff NULLS FIRST, state, fips NULLS FIRST, population_from NULLS FIRST,
            population_to NULLS FIRST, suicides_from NULLS FIRST, suicides_to NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY year_from
        ORDER BY suicide_percent_diff NULLS FIRST, state, fips NULLS FIRST, population_from NULLS FIRST,
            population_to NULLS FIRST, suicides_from NULLS FIRST, suicides_to NULLS FIRST,
            unemployment_percent_diff NULLS FIRST, copy_number
    ) AS bimode
FROM (
    SELECT
        a.year AS year_from, b.year AS year_to, a.state, a.fips,
        a.population AS population_from, b.population AS population_to,
        a.suicides AS suicides_from, b.suicides AS suicides_to,
        b.suicide_percent - a.suicide_percent AS suicide_percent_diff,
        b.unemployment_percent - a.unemployment_percent AS unemployment_percent_diff,
        row_number() OVER () AS copy_number
    FROM state_annual_classes AS a
    JOIN state_annual_classes AS b ON a.state = b.state AND b.year = a.year + 1
)
