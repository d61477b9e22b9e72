SELECT
    cause_name, year, state, fips, population, deaths, death_percent, unemployment_percent,
    100 * (death_percent / nullif(unemployment_percent, 0)) AS ratio_percent,
    ntile(3) OVER (
        PARTITION BY cause_name, year
        ORDER BY unemployment_percent NULLS FIRST, state, fips NULLS FIRST, population NULLS FIRST,
            deaths NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY cause_name, year
        ORDER BY death_percent NULLS FIRST, state, fips NULLS FIRST, population NULLS FIRST, deaths NULLS FIRST,
            unemployment_percent NULLS FIRST, copy_number
    ) AS bimode
FROM (
    SELECT *, 100 * (deaths::DOUBLE / nullif(population, 0)) AS death_percent, row_number() OVER () AS copy_number
    FROM state_population_by_year
    JOIN state_deaths_by_year USING (state, year)
    JOIN state_unemployment_by_year USING (state, year)
)
