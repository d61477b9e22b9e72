SELECT
    year,
    state_name AS state,
    CASE WHEN regexp_full_match(state_fips, ' *[+-]?[0-9]{1,18} *') THEN try_cast(state_fips AS BIGINT) END // 1000
        AS fips,
    CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *') THEN try_cast(cell AS BIGINT) END AS population
FROM state_population,
    LATERAL (VALUES (2007, pop_2007), (2008, pop_2008), (2009, pop_2009), (2010, pop_2010), (2011, pop_2011))
    AS cells(year, cell)
