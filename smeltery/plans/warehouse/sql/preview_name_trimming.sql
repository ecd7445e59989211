WITH pairs AS (
    SELECT name, trim(name, ' ')
    FROM (SELECT unnest([cst_firstname, cst_lastname]) AS name FROM crm_cust_info)
)
FROM {{changed_pairs}}
