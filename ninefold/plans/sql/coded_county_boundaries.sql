SELECT *, CASE WHEN regexp_full_match(geoid20, ' *[+-]?[0-9]{1,18} *') THEN try_cast(geoid20 AS BIGINT) END AS code
FROM county_boundaries
