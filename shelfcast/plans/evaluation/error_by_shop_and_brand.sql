WITH errors AS {{item_mean_errors}}
SELECT 'shop' AS group_kind, shop_id AS group_id, count(*) AS n, avg(e) AS mean_error
FROM errors
WHERE shop_id IS NOT NULL
GROUP BY shop_id
UNION ALL
SELECT 'brand', brand_id, count(*), avg(e)
FROM errors
WHERE brand_id IS NOT NULL
GROUP BY brand_id
