SELECT
    state,
    year,
    count(*) AS source_rows,
    count(*) FILTER (NOT has_unemployment) AS no_unemployment_rows,
    count(*) FILTER (has_unemployment AND NOT has_boundary) AS no_boundary_rows,
    count(*) FILTER (has_unemployment AND has_boundary) AS mapped_rows,
    coalesce(sum(deaths) FILTER (NOT (has_unemployment AND has_boundary)), 0)::BIGINT AS lost_suicides
FROM (
    SELECT
        *,
        EXISTS (SELECT 1 FROM county_unemployment WHERE state = d.state AND county = d.county) AS has_unemployment,
        EXISTS (SELECT 1 FROM coded_county_boundaries WHERE code = d.geoid20) AS has_boundary
    FROM county_deaths_staging AS d
    WHERE injury_intent = 'Suicide' AND year BETWEEN 2007 AND 2011
)
GROUP BY state, year
