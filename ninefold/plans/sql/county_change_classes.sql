SELECT
    * EXCLUDE (copy_number),
    ntile(3) OVER (
        PARTITION BY state, year_from
        ORDER BY unemployment_percent_diff NULLS FIRST, county, geoid20 NULLS FIRST, suicides_from NULLS FIRST,
            suicides_to NULLS FIRST, suicide_percent_diff NULLS FIRST, copy_number
    ) || '.' || ntile(3) OVER (
        PARTITION BY state, year_from
        ORDER BY suicide_percent_diff NULLS FIRST, county, geoid20 NULLS FIRST, suicides_from NULLS FIRST,
            suicides_to NULLS FIRST, unemployment_percent_diff NULLS FIRST, copy_number
    ) AS bimode
FROM (
    SELECT
        a.state, a.county, a.geoid20, a.year AS year_from, b.year AS year_to,
        a.suicides AS suicides_from, b.suicides AS suicides_to,
        b.suicide_percent - a.suicide_percent AS suicide_percent_diff,
        b.unemployment_percent - a.unemployment_percent AS unemployment_percent_diff,
        row_number() OVER () AS copy_number
    FROM county_suicide_rates AS a
    JOIN county_suicide_rates AS b ON a.state = b.state AND a.county = b.county AND b.year = a.year + 1
)
