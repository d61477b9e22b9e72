SELECT * FROM county_change_classes
