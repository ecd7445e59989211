FROM hospital_staffing WHERE county_name <> 'Statewide'
