WITH residents AS (
    SELECT year, fips, population, array_to_string(
        list_transform(
            regexp_extract_all(trim(state, ' '), '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
        ), ''
    ) AS state
    FROM state_population_by_year
), drawable AS (
    SELECT array_to_string(
        list_transform(
            regexp_extract_all(trim(state_name, ' '), '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
        ), ''
    ) AS state
    FROM state_boundaries
    WHERE state_name IS NOT NULL
), joined AS (
    SELECT *, 100 * (suicides::DOUBLE / nullif(population, 0)) AS suicide_percent, row_number() OVER () AS copy_number
    FROM residents
    JOIN (SELECT year, trim(state, ' ') AS state, deaths AS suicides FROM state_suicides_by_year) USING (state, year)
    JOIN (SELECT * REPLACE (trim(state, ' ') AS state) FROM state_unemployment_by_year) USING (state, year)
)
SELECT
    year, state, fips, population, suicides, suicide_percent, unemployment_percent,
    100 * (suicide_percent / nullif(unemployment_percent, 0)) AS suicide_unemployment_ratio_percent,
    ntile(3) OVER (
        PARTITION BY year
        ORDER BY unemployment_percent NULLS FIRST, state, fips NULLS FIRST, population NULLS FIRST,
            suicides NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY year
        ORDER BY suicide_percent NULLS FIRST, state, fips NULLS FIRST, population NULLS FIRST, suicides NULLS FIRST,
            unemployment_percent NULLS FIRST, copy_number
    ) AS bimode,
    state IN (SELECT state FROM drawable) AS has_boundary
FROM joined
