SELECT
    state, county, geoid20,
    count(*) OVER (PARTITION BY state, county) AS codes_for_name,
    count(*) OVER (PARTITION BY geoid20) AS names_for_code,
    min(year) AS first_year, max(year) AS last_year, count(*) AS row_count
FROM county_deaths_staging
WHERE county IS NOT NULL AND geoid20 IS NOT NULL AND year BETWEEN 2007 AND 2011
GROUP BY state, county, geoid20
QUALIFY codes_for_name > 1 OR names_for_code > 1
