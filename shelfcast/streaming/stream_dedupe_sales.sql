SELECT DISTINCT * EXCLUDE (row_id, loaded_at)
FROM shop_sales
