WITH folds AS (
    SELECT count(*) AS n, count(*) // 6 AS t, CAST(unnest(range(5)) AS INTEGER) AS fold
    FROM shop_sales
)
SELECT
    fold,
    CASE WHEN row_pos < n - (5 - fold) * t THEN 'train' ELSE 'val' END AS split,
    count(*) AS n_rows,
    arg_min(row_id, row_pos) AS first_row_id,
    arg_max(row_id, row_pos) AS last_row_id,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    coalesce(sum(item_cnt_day), 0) AS units
FROM folds
JOIN {{numbered_sales}} ON row_pos < n - (4 - fold) * t
WHERE t > 0
GROUP BY fold, split
