SELECT layer, state, county, ogc_fid, geometry, bimode, fill_color, 4326 AS srid
FROM (
    SELECT 'county' AS grain, false AS shows_change, year, state, county, ogc_fid, geometry, bimode
    FROM county_annual_layers
    UNION ALL
    SELECT 'county', true, year_to, state, county, ogc_fid, geometry, bimode FROM county_change_layers
    UNION ALL
    SELECT 'state', false, year, state, NULL, ogc_fid, geometry, bimode FROM state_annual_layers
    UNION ALL
    SELECT 'state', true, year_to, state, NULL, ogc_fid, geometry, bimode FROM state_change_layers
)
JOIN layer_names USING (grain, shows_change, year)
JOIN class_colors USING (bimode)
