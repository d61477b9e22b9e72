SELECT
    *,
    ntile(5) OVER (
        PARTITION BY year, injury_intent
        ORDER BY death_percent NULLS FIRST, state, county NULLS FIRST, geoid20 NULLS FIRST, deaths NULLS FIRST,
            population NULLS FIRST
    )::INT AS tile
FROM county_death_rates
WHERE injury_intent IS NOT NULL AND year BETWEEN 2007 AND 2011
