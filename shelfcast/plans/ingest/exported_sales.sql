SELECT * EXCLUDE (loaded_at)
FROM shop_sales
