SELECT
    state, county, geoid20, year, injury_intent, suicides AS suicides_09, population AS population_09,
    unemployment_percent AS unemployment_percent_09, suicide_percent AS suicide_percent_09, bimode
FROM county_annual_classes
WHERE year = 2009
