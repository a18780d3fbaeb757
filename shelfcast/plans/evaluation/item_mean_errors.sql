WITH earlier AS (SELECT item_id, item_cnt_day FROM shop_sales WHERE date_block_num < 25),
items AS (SELECT item_id, avg(item_cnt_day) AS mean FROM earlier GROUP BY item_id),
scored AS (
    SELECT
        shop_id, brand_id, promo,
        item_cnt_day AS actual,
        coalesce(mean, (SELECT avg(item_cnt_day) FROM earlier), 0) AS predicted
    FROM shop_sales
    LEFT JOIN items USING (item_id)
    WHERE date_block_num = 25 AND item_cnt_day IS NOT NULL
)
SELECT *, actual - predicted AS e
FROM scored
