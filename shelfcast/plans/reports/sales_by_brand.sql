SELECT brand_id, coalesce(sum(item_cnt_day), 0) AS units
FROM shop_sales
WHERE brand_id IS NOT NULL
GROUP BY brand_id
