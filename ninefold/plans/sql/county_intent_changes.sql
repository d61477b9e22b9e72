SELECT
    a.state, a.county, a.injury_intent, a.geoid20, a.year AS year_from, b.year AS year_to,
    a.deaths AS deaths_from, b.deaths AS deaths_to, b.death_percent - a.death_percent AS death_percent_diff
FROM county_death_rates AS a
JOIN county_death_rates AS b
    ON a.state = b.state AND a.county = b.county AND a.injury_intent = b.injury_intent AND b.year = a.year::BIGINT + 1
