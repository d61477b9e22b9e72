SELECT
    cause_name,
    data_year AS year,
    array_to_string(
        list_transform(regexp_extract_all(state, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), ''
    ) AS state,
    CASE WHEN regexp_full_match(digits, ' *[+-]?[0-9]{1,18} *') THEN try_cast(digits AS BIGINT) END AS deaths
FROM (SELECT *, replace(deaths, ',', '') AS digits FROM state_deaths)
WHERE data_year BETWEEN 2007 AND 2011 AND cause_name IS NOT NULL
