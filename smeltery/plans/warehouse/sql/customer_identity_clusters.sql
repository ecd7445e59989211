WITH RECURSIVE uses AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info WHERE cst_id IS NOT NULL
), reach(cst_id, other) AS (
    SELECT cst_id, cst_id FROM uses
    UNION
    SELECT reach.cst_id, b.cst_id
    FROM reach JOIN uses a ON a.cst_id = other JOIN uses b ON b.number = a.number
)
SELECT cst_id, min(other) AS master_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
