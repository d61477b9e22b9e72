SELECT
    year, state, fips, population, deaths AS suicides,
    100 * (deaths::DOUBLE / nullif(population, 0)) AS suicide_percent
FROM state_population_by_year
JOIN state_suicides_by_year USING (state, year)
