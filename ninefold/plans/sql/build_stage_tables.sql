WITH stored AS (
    SELECT 'state_population_by_year' AS stage, 2007 AS first_year, list(year) AS years FROM state_population_by_year
    UNION ALL
    SELECT 'state_suicides_by_year' AS stage, 2007 AS first_year, list(year) AS years FROM state_suicides_by_year
    UNION ALL
    SELECT 'state_suicide_rates' AS stage, 2007 AS first_year, list(year) AS years FROM state_suicide_rates
    UNION ALL
    SELECT 'state_unemployment_by_year' AS stage, 2007 AS first_year, list(year) AS years
    FROM state_unemployment_by_year
    UNION ALL
    SELECT 'state_annual_classes' AS stage, 2007 AS first_year, list(year) AS years FROM state_annual_classes
    UNION ALL
    SELECT 'state_annual_layers' AS stage, 2007 AS first_year, list(year) AS years FROM state_annual_layers
    UNION ALL
    SELECT 'county_annual_classes' AS stage, 2007 AS first_year, list(year) AS years FROM county_annual_classes
    UNION ALL
    SELECT 'county_annual_layers' AS stage, 2007 AS first_year, list(year) AS years FROM county_annual_layers
    UNION ALL
    SELECT 'state_change_classes' AS stage, 2008 AS first_year, list(year_to) AS years FROM state_change_classes
    UNION ALL
    SELECT 'state_change_layers' AS stage, 2008 AS first_year, list(year_to) AS years FROM state_change_layers
    UNION ALL
    SELECT 'county_change_classes' AS stage, 2008 AS first_year, list(year_to) AS years FROM county_change_classes
    UNION ALL
    SELECT 'county_change_layers' AS stage, 2008 AS first_year, list(year_to) AS years FROM county_change_layers
)
SELECT stage, year::INT AS year, coalesce(len(list_filter(years, lambda y: y = year)), 0) AS row_count
FROM (SELECT *, unnest(range(first_year, 2012)) AS year FROM stored)
