SELECT
    state, fips, population_from AS population_09, population_to AS population_10,
    suicides_from AS suicides_09, suicides_to AS suicides_10, suicide_percent_diff, unemployment_percent_diff, bimode
FROM state_change_classes
WHERE year_from = 2009
