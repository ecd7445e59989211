SELECT upper(rtrim(prd_key, ' ')) AS product_number,
       count(DISTINCT upper(rtrim(cat_id, ' '))) AS categories
FROM {{silver_products}} GROUP BY ALL HAVING categories > 1
