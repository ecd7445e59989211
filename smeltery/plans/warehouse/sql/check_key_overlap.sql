WITH layers AS (
    (WITH customers AS (FROM crm_cust_info), demographics AS (FROM erp_cust_az12),
          locations AS (FROM erp_loc_a101), products AS (SELECT *, prd_key AS cat_id FROM crm_prd_info)
     SELECT 'bronze' AS layer, * FROM {{link_keys}})
    UNION ALL
    (WITH customers AS {{silver_customers}}, demographics AS {{silver_demographics}},
          locations AS {{silver_locations}}, products AS {{silver_products}}
     SELECT 'silver', * FROM {{link_keys}})
), sets AS (
    SELECT layer, link,
           list_distinct([upper(rtrim(k, ' ')) FOR k IN coalesce(left_keys, [])]) AS l,
           list_distinct([upper(rtrim(k, ' ')) FOR k IN coalesce(right_keys, [])]) AS r
    FROM layers
)
SELECT layer, link, (len(l) + len(r) - len(list_distinct(l || r)))::BIGINT AS in_both,
       len(l) - in_both AS left_only, len(r) - in_both AS right_only
FROM sets
