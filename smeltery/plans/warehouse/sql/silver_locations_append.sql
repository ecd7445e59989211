SELECT * FROM {{silver_locations}}
UNION ALL (
    WITH erp_loc_a101 AS {{delivered_locations}}
    SELECT * REPLACE (TIMESTAMP '2025-01-02' AS dwh_create_time) FROM {{silver_locations}}
)
