SELECT
    state, county, year, bimode, suicide_percent, lower_percent, upper_percent,
    1 + (lower_percent > first_limit)::INT + (lower_percent > second_limit)::INT AS lowest_tile,
    1 + (upper_percent > first_limit)::INT + (upper_percent > second_limit)::INT AS highest_tile,
    lowest_tile < highest_tile AS is_doubtful
FROM (
    SELECT
        *,
        CASE WHEN suicides >= 0 AND population > 0 THEN suicides::DOUBLE END AS n,
        100 * if(n = 0, 0, n * pow(1 - 1 / (9 * n) - 1.96 / (3 * sqrt(n)), 3)) / population AS lower_percent,
        100 * (n + 1) * pow(1 - 1 / (9 * (n + 1)) + 1.96 / (3 * sqrt(n + 1)), 3) / population AS upper_percent,
        coalesce(suicide_percent, '-inf') AS rate,
        right(bimode, 1)::INT AS tile,
        coalesce(
            if(tile > 1, max(rate) FILTER (tile <= 1) OVER one_map, min(rate) FILTER (tile > 1) OVER one_map), 'inf'
        ) AS first_limit,
        coalesce(
            if(tile > 2, max(rate) FILTER (tile <= 2) OVER one_map, min(rate) FILTER (tile > 2) OVER one_map), 'inf'
        ) AS second_limit
    FROM county_annual_classes
    WINDOW one_map AS (PARTITION BY state, year)
)
WHERE n IS NOT NULL
