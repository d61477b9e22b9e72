SELECT
    state, county, geoid20, year, deaths AS suicides, population, unemployment_percent,
    100 * (deaths::DOUBLE / nullif(population, 0)) AS suicide_percent
FROM county_deaths_staging
JOIN county_unemployment_by_year USING (state, county, year)
WHERE injury_intent = 'Suicide'
