SELECT b.ogc_fid, b.geom AS geometry, b.fid, c.*
FROM state_annual_classes AS c
JOIN state_boundaries AS b ON b.state_name = c.state
