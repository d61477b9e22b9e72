WITH present AS (
    SELECT DISTINCT state, county, year FROM county_suicide_rates
), absent AS (
    SELECT state, county, unnest([2007, 2008, 2009, 2010, 2011]) AS year FROM present
    EXCEPT SELECT * FROM present
)
SELECT
    state, county, absent.year AS missing_year,
    max(present.year) FILTER (present.year < absent.year) AS previous_year,
    min(present.year) FILTER (present.year > absent.year) AS next_year
FROM absent
JOIN present USING (state, county)
GROUP BY state, county, absent.year
