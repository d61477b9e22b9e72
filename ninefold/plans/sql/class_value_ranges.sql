SELECT
    state, year, measure, tile, count(*) AS row_count, count(*) - count(figure) AS null_count,
    min(figure) AS min_value, max(figure) AS max_value
FROM (
    SELECT state, year, 'unemployment_percent' AS measure, bimode[1]::INT AS tile, unemployment_percent AS figure
    FROM county_annual_classes
    UNION ALL
    SELECT state, year, 'suicide_percent', bimode[3]::INT, suicide_percent FROM county_annual_classes
)
GROUP BY state, year, measure, tile
