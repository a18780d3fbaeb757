SELECT
    brand_id,
    count(DISTINCT item_id) AS unique_items_per_brand,
    coalesce(sum(item_cnt_day), 0) AS total_sales_per_brand,
    avg(item_price) AS avg_price_per_brand,
    avg(discamount) AS avg_discount_per_brand
FROM shop_sales
WHERE brand_id IS NOT NULL
GROUP BY brand_id
