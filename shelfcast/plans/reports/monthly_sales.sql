SELECT date_block_num, coalesce(sum(item_cnt_day), 0) AS units
FROM shop_sales
WHERE date_block_num IS NOT NULL
GROUP BY date_block_num
