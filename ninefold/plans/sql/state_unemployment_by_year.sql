SELECT
    year,
    array_to_string(
        list_transform(regexp_extract_all(state, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), ''
    ) AS state,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS unemployment_percent
FROM state_unemployment,
    LATERAL (VALUES (2007, rate_2007), (2008, rate_2008), (2009, rate_2009), (2010, rate_2010), (2011, rate_2011))
    AS cells(year, cell)
