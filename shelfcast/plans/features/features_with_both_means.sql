WITH numbered AS MATERIALIZED (
    SELECT
        *,
        CASE WHEN item_id IS NOT NULL THEN item_cnt_day END AS units,
        row_number() OVER (
            ORDER BY
                sale_date NULLS LAST, row_id, days_with_0_balance NULLS LAST,
                item_category_id, item_category
        ) - 1 AS row_pos
    FROM {{clean_sales}}
),
lagged AS (
    SELECT
        *,
        lag(units, 1) OVER item AS lag_1,
        lag(units, 2) OVER item AS lag_2,
        lag(units, 3) OVER item AS lag_3
    FROM numbered
    WINDOW item AS (PARTITION BY item_id ORDER BY row_pos)
),
averaged AS (
    SELECT
        *,
        CASE WHEN count(lag_1) OVER recent = 3 THEN avg(lag_1) OVER recent END AS of_table,
        (lag_1 + lag_2 + lag_3) / 3 AS of_item
    FROM lagged
    WINDOW recent AS (ORDER BY row_pos ROWS 2 PRECEDING)
),
filled AS (
    SELECT
        *,
        last_value(of_table IGNORE NULLS) OVER (ORDER BY row_pos) AS table_mean,
        last_value(of_item IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY row_pos) AS item_mean
    FROM averaged
),
by_price AS (
    SELECT * EXCLUDE (q)
    FROM (SELECT *, (SELECT quantile_cont(item_price, [0.25, 0.75]) FROM filled) AS q FROM filled)
    WHERE item_price BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_discount AS (
    SELECT * EXCLUDE (q)
    FROM (
        SELECT *, (SELECT quantile_cont(discamount, [0.25, 0.75]) FROM by_price) AS q FROM by_price
    )
    WHERE discamount BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_length AS (
    SELECT * EXCLUDE (q)
    FROM (
        SELECT *, (SELECT quantile_cont(promo_time, [0.25, 0.75]) FROM by_discount) AS q
        FROM by_discount
    )
    WHERE promo_time BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
)
SELECT
    row_pos,
    row_id,
    CASE date_block_num WHEN 25 THEN 'test' WHEN 24 THEN 'val' ELSE 'train' END AS split,
    date_block_num,
    CAST(month(sale_date) AS INTEGER) AS sale_month,
    shop_id, item_id, brand_id, item_cnt_day, item_price, discamount, promo, size_disc, spec_promo,
    coalesce(days_with_0_balance, 0) AS days_with_0_balance,
    item_category_id,
    item_category,
    CAST(day(sale_date) AS INTEGER) AS sale_day,
    CAST(isodow(sale_date) - 1 AS INTEGER) AS day_of_week,
    CAST(week(sale_date) AS INTEGER) AS week_of_year,
    coalesce(lag_1, 0) AS lag_1,
    coalesce(lag_2, 0) AS lag_2,
    coalesce(table_mean, 0) AS table_mean,
    coalesce(item_mean, 0) AS item_mean,
    ln(1 + greatest(item_price, 1e-6)) AS log_item_price
FROM by_length
WHERE date_block_num <= 25
