SELECT
    state,
    county,
    year,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS unemployment_percent
FROM county_unemployment,
    LATERAL (
        VALUES (2007, annual_2007), (2008, annual_2008), (2009, annual_2009), (2010, annual_2010), (2011, annual_2011)
    ) AS cells(year, cell)
