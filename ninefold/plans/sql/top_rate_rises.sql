SELECT
    state, year_from,
    row_number() OVER (PARTITION BY state, year_from ORDER BY suicide_percent_diff DESC, county)::INT AS rise_rank,
    county, suicide_percent_diff, unemployment_percent_diff
FROM (
    SELECT *
    FROM county_change_classes
    WHERE suicide_percent_diff > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, county, year_from
        ORDER BY suicide_percent_diff DESC, unemployment_percent_diff DESC NULLS LAST
    )
)
QUALIFY rise_rank <= 5
