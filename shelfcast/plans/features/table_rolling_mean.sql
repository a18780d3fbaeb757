SELECT
    row_id,
    lag_1,
    CASE WHEN count(lag_1) OVER recent = 3 THEN avg(lag_1) OVER recent END AS rolling_mean_3
FROM {{item_lag_features}}
JOIN {{numbered_sales}} USING (row_id)
WINDOW recent AS (ORDER BY row_pos ROWS 2 PRECEDING)
