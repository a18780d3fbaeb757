WITH months AS (
    SELECT item_id, date_block_num, coalesce(sum(item_cnt_day), 0) AS units
    FROM shop_sales
    WHERE item_id IS NOT NULL AND date_block_num IS NOT NULL
    GROUP BY item_id, date_block_num
)
SELECT
    m.item_id,
    m.date_block_num,
    m.units,
    coalesce(sum(e.units) FILTER (e.date_block_num = m.date_block_num - 1), 0) AS lag_1_months,
    coalesce(sum(e.units) FILTER (e.date_block_num = m.date_block_num - 2), 0) AS lag_2_months,
    coalesce(sum(e.units), 0) / 3 AS rolling_mean_3_months
FROM months AS m
LEFT JOIN months AS e
    ON e.item_id = m.item_id AND m.date_block_num - e.date_block_num BETWEEN 1 AND 3
GROUP BY m.item_id, m.date_block_num, m.units
