SELECT
    b.ogc_fid, b.geom AS geometry, b.statefp20, b.countyfp20, b.countyns20, b.geoid20, b.name20, b.namelsad20,
    b.lsad20, b.classfp20, b.mtfcc20, b.csafp20, b.cbsafp20, b.metdivfp20, b.funcstat20, b.aland20, b.awater20,
    b.intptlat20, b.intptlon20, c.* EXCLUDE (geoid20, injury_intent)
FROM county_annual_classes AS c
JOIN coded_county_boundaries AS b ON b.code = c.geoid20
