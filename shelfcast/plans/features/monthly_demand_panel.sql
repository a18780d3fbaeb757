WITH totals AS {{monthly_totals}},
grid AS (
    SELECT
        shop_id,
        item_id,
        unnest(generate_series(min(date_block_num), (SELECT max(date_block_num) FROM totals))) AS p
    FROM totals
    GROUP BY shop_id, item_id
)
SELECT
    shop_id,
    item_id,
    CAST(p AS INTEGER) AS date_block_num,
    CAST(p - 12 * floor(p / 12) + 1 AS INTEGER) AS sale_month,
    coalesce(sum(t.units) FILTER (t.date_block_num = p), 0) AS units,
    coalesce(sum(t.units) FILTER (t.date_block_num = p - 1), 0) AS lag_1_months,
    coalesce(sum(t.units) FILTER (t.date_block_num = p - 2), 0) AS lag_2_months,
    coalesce(sum(t.units) FILTER (t.date_block_num BETWEEN p - 3 AND p - 1), 0) / 3
        AS rolling_mean_3_months
FROM grid
JOIN totals AS t USING (shop_id, item_id)
GROUP BY shop_id, item_id, p
