SELECT
    *,
    CASE
        WHEN population_rows = 0 THEN 'population'
        WHEN suicide_rows = 0 THEN 'suicides'
        WHEN unemployment_rows = 0 THEN 'unemployment'
        ELSE 'boundary'
    END AS lost_at
FROM (
    SELECT
        k.state,
        k.year,
        (SELECT count(*) FROM state_population_by_year WHERE state = k.state AND year = k.year) AS population_rows,
        (SELECT count(*) FROM state_suicides_by_year WHERE state = k.state AND year = k.year) AS suicide_rows,
        (SELECT count(*) FROM state_unemployment_by_year WHERE state = k.state AND year = k.year) AS unemployment_rows,
        (SELECT count(*) FROM state_boundaries WHERE state_name = k.state) AS boundary_rows
    FROM (
        SELECT state, year FROM state_population_by_year
        UNION SELECT state, year FROM state_suicides_by_year
        UNION SELECT state, year FROM state_unemployment_by_year
        EXCEPT SELECT state, year FROM state_annual_layers
    ) AS k
    WHERE k.state IS NOT NULL
)
