SELECT
    year,
    row_number() OVER (
        PARTITION BY year
        ORDER BY state, fips NULLS FIRST, population NULLS FIRST, suicides NULLS FIRST,
            unemployment_percent NULLS FIRST, bimode
    ) AS row_position,
    state, fips, population, suicides, unemployment_percent, bimode
FROM state_annual_classes
