WITH entries AS (
    SELECT shop_id, item_id, sale_year, sale_month, item_cnt_day AS units, NULL AS days
    FROM shop_sales
    UNION ALL
    SELECT store, itemid, stock_year, stock_month, NULL, days
    FROM {{stock_days}}
),
months AS (
    SELECT
        shop_id, item_id, make_date(sale_year, sale_month, 1) AS first_day,
        coalesce(sum(units), 0) AS units, greatest(floor(max(days)), 0) AS days
    FROM entries
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
        AND sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12
    GROUP BY ALL
),
pairs AS (
    SELECT
        shop_id, item_id, sum(units) AS units,
        CAST(sum(least(days, day(last_day(first_day)))) AS BIGINT) AS out_days,
        last_day(max(first_day)) - min(first_day) + 1 - out_days AS stocked_days
    FROM months
    GROUP BY shop_id, item_id
)
SELECT *, greatest(units, 0) / nullif(stocked_days, 0) * out_days AS lost_units
FROM pairs
WHERE out_days > 0
