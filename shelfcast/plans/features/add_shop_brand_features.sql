SELECT
    row_id,
    coalesce(unique_items_per_shop, 0) AS unique_items_per_shop,
    coalesce(total_sales_per_shop, 0) AS total_sales_per_shop,
    coalesce(unique_items_per_brand, 0) AS unique_items_per_brand,
    coalesce(total_sales_per_brand, 0) AS total_sales_per_brand,
    coalesce(avg_price_per_brand, 0) AS avg_price_per_brand,
    coalesce(avg_discount_per_brand, 0) AS avg_discount_per_brand
FROM shop_sales
LEFT JOIN {{shop_stats}} USING (shop_id)
LEFT JOIN {{brand_stats}} USING (brand_id)
