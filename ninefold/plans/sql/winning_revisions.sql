SELECT *, count(*) OVER figure AS revision_count
FROM (
    SELECT DISTINCT
        state,
        string_split(county, ',')[1] AS county,
        CASE WHEN regexp_full_match(county_code, ' *[+-]?[0-9]{1,18} *') THEN try_cast(county_code AS BIGINT) END
            AS geoid20,
        data_year AS year,
        injury_intent,
        CASE WHEN regexp_full_match(deaths, ' *[+-]?[0-9]{1,18} *') THEN try_cast(deaths AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(population, ' *[+-]?[0-9]{1,18} *') THEN try_cast(population AS BIGINT) END
            AS population,
        revision_id,
        issued_at,
        change_kind
    FROM county_death_revisions
)
WHERE change_kind IN ('set', 'withdraw') AND geoid20 IS NOT NULL AND year IS NOT NULL AND injury_intent IS NOT NULL
WINDOW figure AS (PARTITION BY geoid20, year, injury_intent)
QUALIFY row_number() OVER (figure ORDER BY issued_at DESC, revision_id DESC) = 1
