WITH layer_years AS (
    SELECT grain, unnest(range(2007, 2012)) AS year FROM (VALUES ('state'), ('county')) AS grains(grain)
)
SELECT grain, false AS shows_change, year, printf('%s_suicide_unemployment_geo_%02d', grain, year - 2000) AS layer
FROM layer_years
UNION ALL
SELECT grain, true, year, printf('%s_suicide_unemployment_diff_geo_%02d_%02d', grain, year - 2001, year - 2000)
FROM layer_years
WHERE year > 2007
