SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, cost, product_line
       ) AS product_key, *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM (SELECT * FROM {{silver_products}} WHERE prd_end_dt IS NULL)
    LEFT JOIN {{silver_categories}} ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
) AS merged(product_id, product_number, product_name, category_id, category, subcategory,
            maintenance, cost, product_line, start_date)
