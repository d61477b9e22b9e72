WITH summed AS (
    SELECT
        state, year, count(*) AS county_rows, count(*) - count(deaths) AS unknown_rows,
        coalesce(sum(deaths), 0)::BIGINT AS county_suicides,
        array_to_string(
            list_transform(regexp_extract_all(state, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), ''
        ) AS title
    FROM (SELECT DISTINCT * FROM county_deaths_staging WHERE injury_intent = 'Suicide' AND year BETWEEN 2007 AND 2011)
    GROUP BY state, year
), published AS (
    SELECT state AS title, year, max(deaths) AS state_suicides FROM state_suicides_by_year GROUP BY state, year
)
SELECT * EXCLUDE (title), state_suicides - county_suicides AS unaccounted
FROM summed
LEFT JOIN published USING (title, year)
