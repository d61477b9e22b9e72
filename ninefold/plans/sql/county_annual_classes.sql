SELECT
    state, county, geoid20, year, 'Suicide' AS injury_intent, suicides, population, unemployment_percent,
    suicide_percent,
    ntile(3) OVER (
        PARTITION BY state, year
        ORDER BY unemployment_percent NULLS FIRST, county, geoid20 NULLS FIRST, suicides NULLS FIRST,
            population NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY state, year
        ORDER BY suicide_percent NULLS FIRST, county, geoid20 NULLS FIRST, suicides NULLS FIRST,
            population NULLS FIRST, unemployment_percent NULLS FIRST, copy_number
    ) AS bimode
FROM (SELECT *, row_number() OVER () AS copy_number FROM county_suicide_rates)
