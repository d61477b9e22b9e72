SELECT *, 100 * (deaths::DOUBLE / nullif(population, 0)) AS death_percent FROM county_deaths_staging
