SELECT * FROM erp_loc_a101 WHERE regexp_full_match(cntry, '(?i) *(DE|US|USA) *')
