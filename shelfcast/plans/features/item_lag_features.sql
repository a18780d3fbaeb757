SELECT
    row_id,
    item_id,
    item_cnt_day,
    lag(units, 1) OVER item AS lag_1,
    lag(units, 2) OVER item AS lag_2,
    CASE WHEN count(units) OVER earlier = 3 THEN avg(units) OVER earlier END AS rolling_mean_3
FROM (SELECT *, CASE WHEN item_id IS NOT NULL THEN item_cnt_day END AS units FROM shop_sales)
WINDOW
    item AS (PARTITION BY item_id ORDER BY sale_date NULLS LAST, row_id),
    earlier AS (
        PARTITION BY item_id ORDER BY sale_date NULLS LAST, row_id
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
