SELECT * EXCLUDE (dwh_create_time) FROM {{current_products_view}}
