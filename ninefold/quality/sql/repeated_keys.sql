SELECT source_name, state, county, year, count(*) AS row_count, count(DISTINCT figures) AS version_count
FROM (
    SELECT 'county_deaths_staging' AS source_name, state, county, year, [geoid20, deaths, population]::TEXT AS figures
    FROM county_deaths_staging
    WHERE injury_intent = 'Suicide' AND year BETWEEN 2007 AND 2011 AND county IS NOT NULL
    UNION ALL
    SELECT 'county_unemployment_by_year', state, county, year, [0 - unemployment_percent]::TEXT
    FROM county_unemployment_by_year
    WHERE county IS NOT NULL
    UNION ALL
    SELECT 'state_population_by_year', state, NULL, year, [fips, population]::TEXT FROM state_population_by_year
    UNION ALL
    SELECT 'state_suicides_by_year', state, NULL, year, [deaths]::TEXT FROM state_suicides_by_year
    UNION ALL
    SELECT 'state_unemployment_by_year', state, NULL, year, [0 - unemployment_percent]::TEXT
    FROM state_unemployment_by_year
)
WHERE state IS NOT NULL
GROUP BY source_name, state, county, year
HAVING count(*) > 1
