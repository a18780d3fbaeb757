WITH sold AS (
    SELECT shop_id, item_id, date_block_num AS period, sum(item_cnt_day) AS units
    FROM shop_sales
    GROUP BY ALL
)
SELECT
    request_id, date_block_num, shop_id, item_id,
    CASE
        WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL THEN 'incomplete'
        WHEN NOT EXISTS (
            FROM sold AS s WHERE s.shop_id = r.shop_id AND s.period < r.date_block_num
        ) THEN 'new_shop'
        WHEN NOT EXISTS (
            FROM sold AS s WHERE s.item_id = r.item_id AND s.period < r.date_block_num
        ) THEN 'new_item'
        WHEN NOT EXISTS (
            FROM sold AS s
            WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id AND s.period < r.date_block_num
        ) THEN 'new_pair'
        WHEN NOT EXISTS (
            FROM sold AS s
            WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id
                AND r.date_block_num - s.period BETWEEN 1 AND 3 AND s.units <> 0
        ) THEN 'dormant'
        ELSE 'active'
    END AS history
FROM forecast_requests AS r
