SELECT
    * EXCLUDE (copy_number),
    ntile(3) OVER (
        PARTITION BY year
        ORDER BY unemployment_percent NULLS FIRST, state, county, geoid20 NULLS FIRST, suicides NULLS FIRST,
            population NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY year
        ORDER BY suicide_percent NULLS FIRST, state, county, geoid20 NULLS FIRST, suicides NULLS FIRST,
            population NULLS FIRST, unemployment_percent NULLS FIRST, copy_number
    ) AS bimode
FROM (SELECT *, row_number() OVER () AS copy_number FROM county_suicide_rates)
