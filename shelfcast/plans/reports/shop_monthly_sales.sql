SELECT shop_id, date_block_num, coalesce(sum(item_cnt_day), 0) AS units
FROM shop_sales
WHERE shop_id IS NOT NULL AND date_block_num IS NOT NULL
GROUP BY shop_id, date_block_num
