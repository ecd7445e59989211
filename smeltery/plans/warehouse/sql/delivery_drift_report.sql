WITH earlier AS {{raw_value_counts}}, later AS (
    WITH crm_cust_info AS {{delivered_customers}}, crm_prd_info AS {{delivered_products}},
         crm_sales_details AS {{delivered_sales}}, erp_loc_a101 AS {{delivered_locations}},
         erp_cust_az12 AS {{delivered_demographics}}, erp_px_cat_g1v2 AS {{delivered_categories}}
    FROM {{raw_value_counts}}
), counts AS (
    SELECT table_name, column_name, value, sum(old) AS old, sum(new) AS new
    FROM (SELECT *, uses AS old, 0 AS new FROM earlier UNION ALL SELECT *, 0, uses FROM later) GROUP BY ALL
), gaps AS (
    SELECT table_name, column_name, kind,
           abs(if(kind = 'text', old, sum(old) OVER upto) / nullif(sum(old) OVER whole, 0)
               - if(kind = 'text', new, sum(new) OVER upto) / nullif(sum(new) OVER whole, 0)) AS gap
    FROM counts JOIN {{raw_columns}} USING (table_name, column_name) WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY table_name, column_name),
           upto AS (PARTITION BY table_name, column_name ORDER BY try_cast(value AS BIGINT), value)
), distances AS (
    SELECT table_name, column_name, if(kind = 'text', sum(gap) / 2, max(gap)) AS distance
    FROM gaps GROUP BY table_name, column_name, kind
)
SELECT table_name, column_name, coalesce(sum(old), 0)::BIGINT AS stored_rows,
       coalesce(sum(new), 0)::BIGINT AS delivered_rows,
       coalesce(sum(old) FILTER (value IS NULL), 0)::BIGINT AS stored_missing,
       coalesce(sum(new) FILTER (value IS NULL), 0)::BIGINT AS delivered_missing,
       count(value) FILTER (old = 0) AS new_values, min(distance) AS distance
FROM {{raw_columns}}
LEFT JOIN counts USING (table_name, column_name) LEFT JOIN distances USING (table_name, column_name)
GROUP BY table_name, column_name
