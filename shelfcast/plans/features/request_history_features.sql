WITH items AS (
    SELECT item_id, min(brand_id) AS brand_id, min(item_category_id) AS item_category_id
    FROM item_catalog
    GROUP BY item_id
)
SELECT
    r.request_id, r.date_block_num, r.shop_id, r.item_id,
    CAST(r.date_block_num - 12 * floor(r.date_block_num / 12) + 1 AS INTEGER) AS sale_month,
    coalesce(i.brand_id, 0) AS brand_id,
    coalesce(i.item_category_id, -1) AS item_category_id,
    coalesce(sum(t.units) FILTER (t.date_block_num = r.date_block_num - 1), 0) AS lag_1_months,
    coalesce(sum(t.units) FILTER (t.date_block_num = r.date_block_num - 2), 0) AS lag_2_months,
    coalesce(sum(t.units), 0) / 3 AS rolling_mean_3_months
FROM forecast_requests AS r
LEFT JOIN items AS i ON i.item_id = CAST(r.item_id AS VARCHAR)
LEFT JOIN {{monthly_totals}} AS t
    ON t.shop_id = r.shop_id AND t.item_id = r.item_id
    AND r.date_block_num - t.date_block_num BETWEEN 1 AND 3
GROUP BY r.request_id, r.date_block_num, r.shop_id, r.item_id, i.brand_id, i.item_category_id
