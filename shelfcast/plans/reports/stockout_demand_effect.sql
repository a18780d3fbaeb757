WITH sold AS (
    SELECT shop_id, item_id, sale_month, sale_year, sum(item_cnt_day) AS units
    FROM shop_sales
    GROUP BY ALL
),
missed AS (
    SELECT
        store AS shop_id, itemid AS item_id, stock_month AS sale_month, stock_year AS sale_year,
        max(days) AS days
    FROM {{stock_days}}
    GROUP BY ALL
)
SELECT
    CAST(least(greatest(floor(coalesce(days, 0)), 0), 31) AS INTEGER) AS out_days,
    count(*) AS n_keys,
    avg(coalesce(units, 0)) AS mean_units
FROM sold
FULL JOIN missed USING (shop_id, item_id, sale_month, sale_year)
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
    AND sale_month IS NOT NULL AND sale_year IS NOT NULL
GROUP BY out_days
