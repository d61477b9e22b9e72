WITH high AS (
    SELECT DISTINCT state, county, year FROM county_annual_classes WHERE bimode = '3.3'
), run_starts AS (
    SELECT * FROM high EXCEPT SELECT state, county, year + 1 FROM high
), run_ends AS (
    SELECT * FROM high EXCEPT SELECT state, county, year - 1 FROM high
)
SELECT s.state, s.county, s.year AS first_year, min(e.year) AS last_year, min(e.year) - s.year + 1 AS year_count
FROM run_starts AS s
JOIN run_ends AS e ON s.state = e.state AND s.county = e.county AND e.year >= s.year
GROUP BY s.state, s.county, s.year
HAVING min(e.year) > s.year
