WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY state, year ORDER BY x) + (count(*) OVER (PARTITION BY state, year, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY state, year ORDER BY y) + (count(*) OVER (PARTITION BY state, year, y) - 1) / 2 AS ry
    FROM (SELECT state, year, unemployment_percent AS x, suicide_percent AS y FROM county_suicide_rates)
    WHERE x IS NOT NULL AND y IS NOT NULL
), measured AS (
    SELECT
        state, year, count(*) AS pair_count, corr(x, y) AS by_value, corr(rx, ry) AS by_rank,
        count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS is_defined
    FROM ranked
    GROUP BY state, year
)
SELECT
    state, year, pair_count,
    CASE WHEN is_defined THEN if(abs(by_value) <= 1e-9, 0, by_value) END AS pearson,
    CASE WHEN is_defined THEN if(abs(by_rank) <= 1e-9, 0, by_rank) END AS spearman
FROM measured
