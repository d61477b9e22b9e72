SELECT
    state, county, year, bimode_before, bimode_after,
    CASE WHEN bimode_before IS NULL THEN 'added' WHEN bimode_after IS NULL THEN 'removed' ELSE 'moved' END AS outcome
FROM (SELECT state, county, year, min(bimode) AS bimode_before FROM county_annual_classes GROUP BY ALL)
FULL JOIN (SELECT state, county, year, min(bimode) AS bimode_after FROM revised_county_classes GROUP BY ALL)
    USING (state, county, year)
WHERE coalesce(bimode_before, '') != coalesce(bimode_after, '')
