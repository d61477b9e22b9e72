SELECT
    state,
    string_split(county, ',')[1] AS county,
    CASE
        WHEN regexp_full_match(county_code, ' *[+-]?[0-9]{1,18} *') THEN try_cast(county_code AS BIGINT)
    END AS geoid20,
    data_year AS year,
    injury_intent,
    CASE
        WHEN regexp_full_match(deaths, ' *[+-]?[0-9]{1,18} *') THEN try_cast(deaths AS BIGINT)
    END AS deaths,
    CASE
        WHEN regexp_full_match(population, ' *[+-]?[0-9]{1,18} *') THEN try_cast(population AS BIGINT)
    END AS population
FROM county_deaths
