SELECT
    state, county, year, ogc_fid, geom AS geometry, suicides, population, unemployment_percent, suicide_percent,
    bimode, fill_color
FROM revised_county_classes AS c
JOIN coded_county_boundaries AS b ON b.code = c.geoid20
JOIN class_colors USING (bimode)
