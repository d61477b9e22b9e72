SELECT layer, bimode, count(*) AS feature_count
FROM build_atlas
WHERE NOT regexp_matches(layer, '_geo_0[78]')
GROUP BY layer, bimode
