SELECT year, state, deaths FROM state_deaths_by_year WHERE cause_name = 'Suicide'
