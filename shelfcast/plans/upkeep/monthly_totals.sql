SELECT
    shop_id, item_id, date_block_num,
    coalesce(sum(item_cnt_day), 0) AS units,
    count(*) AS n_rows
FROM shop_sales
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL
GROUP BY shop_id, item_id, date_block_num
