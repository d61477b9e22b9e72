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
    ) AS bimode
FROM (
    SELECT *, row_number() OVER () AS copy_number
    FROM state_suicide_rates
    JOIN state_unemployment_by_year USING (state, year)
)
