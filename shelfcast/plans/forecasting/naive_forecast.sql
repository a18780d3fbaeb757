SELECT r.request_id, least(greatest(coalesce(sum(s.item_cnt_day), 0), 0), 20) AS item_cnt_month
FROM forecast_requests AS r
LEFT JOIN shop_sales AS s
    ON s.shop_id = r.shop_id AND s.item_id = r.item_id AND s.date_block_num = r.date_block_num - 1
GROUP BY r.request_id
