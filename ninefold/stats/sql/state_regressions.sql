WITH fitted AS (
    SELECT
        state, count(*) AS pair_count,
        regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS explained,
        count(*) >= 3 AND max(x) - min(x) >= 1e-9 AS can_fit,
        max(y) - min(y) >= 1e-9 AS y_moves
    FROM (SELECT state, unemployment_percent_diff AS x, suicide_percent_diff AS y FROM county_change_classes)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY state
)
SELECT
    state, pair_count,
    CASE WHEN can_fit THEN if(abs(b) <= 1e-12, 0, b) END AS slope,
    CASE WHEN can_fit THEN if(abs(a) <= 1e-12, 0, a) END AS intercept,
    CASE WHEN can_fit AND y_moves THEN if(abs(explained) <= 1e-12, 0, explained) END AS r_squared
FROM fitted
