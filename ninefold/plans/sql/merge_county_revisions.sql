SELECT *, NULL::BIGINT AS revision_id
FROM county_deaths_staging
ANTI JOIN winning_revisions USING (geoid20, year, injury_intent)
UNION ALL
SELECT state, county, geoid20, year, injury_intent, deaths, population, revision_id
FROM winning_revisions
WHERE change_kind = 'set'
