WITH cells AS (
    SELECT 'state_population' AS table_name, column_name, cell_text
    FROM state_population UNPIVOT (cell_text FOR column_name IN (COLUMNS('^(state_fips|pop_[0-9]+)$')))
    UNION ALL
    SELECT 'state_deaths', 'deaths', deaths FROM state_deaths WHERE deaths IS NOT NULL
    UNION ALL
    SELECT 'state_unemployment', column_name, cell_text
    FROM state_unemployment UNPIVOT (cell_text FOR column_name IN (COLUMNS('^rate_')))
    UNION ALL
    SELECT 'county_deaths', column_name, cell_text
    FROM county_deaths UNPIVOT (cell_text FOR column_name IN (county_code, deaths, population))
    UNION ALL
    SELECT 'county_unemployment', column_name, cell_text
    FROM county_unemployment UNPIVOT (cell_text FOR column_name IN (COLUMNS('^annual_')))
    UNION ALL
    SELECT 'county_boundaries', 'geoid20', geoid20 FROM county_boundaries WHERE geoid20 IS NOT NULL
)
SELECT table_name, column_name, cell_text, count(*) AS cell_count
FROM cells
WHERE NOT CASE
    WHEN table_name LIKE '%unemployment'
        THEN regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND coalesce(isfinite(try_cast(cell_text AS DOUBLE)), false)
    WHEN table_name = 'state_deaths' THEN regexp_full_match(replace(cell_text, ',', ''), ' *[+-]?[0-9]{1,18} *')
    ELSE regexp_full_match(cell_text, ' *[+-]?[0-9]{1,18} *')
END
GROUP BY table_name, column_name, cell_text
