SELECT geoid20, year, injury_intent, revision_id, change_kind, deaths, population, revision_count
FROM winning_revisions
