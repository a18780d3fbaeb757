WITH newest_first AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sale_date DESC, row_id DESC) AS back
    FROM shop_sales
    WHERE item_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT
    item_id,
    count(*) AS n_rows,
    max(sale_date) AS last_date,
    max(row_id) FILTER (back = 1) AS last_row_id,
    max(item_cnt_day) FILTER (back = 1) AS lag_1,
    max(item_cnt_day) FILTER (back = 2) AS lag_2,
    CASE WHEN count(item_cnt_day) FILTER (back <= 3) = 3
        THEN avg(item_cnt_day) FILTER (back <= 3)
    END AS rolling_mean_3
FROM newest_first
GROUP BY item_id
