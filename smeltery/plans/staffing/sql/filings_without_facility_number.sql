FROM hospital_staffing WHERE facility_number IS NULL AND county_name <> 'Statewide'
