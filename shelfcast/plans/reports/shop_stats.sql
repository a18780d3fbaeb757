SELECT
    shop_id,
    count(DISTINCT item_id) AS unique_items_per_shop,
    coalesce(sum(item_cnt_day), 0) AS total_sales_per_shop
FROM shop_sales
WHERE shop_id IS NOT NULL
GROUP BY shop_id
