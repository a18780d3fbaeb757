WITH keyed AS (
    SELECT
        'shop_sales' AS table_name,
        sale_date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL AS complete,
        count(*) AS n,
        count(DISTINCT t) AS variants
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM shop_sales) AS t
    GROUP BY sale_date, shop_id, item_id
    UNION ALL
    SELECT
        'stock_gaps',
        store IS NOT NULL AND itemid IS NOT NULL
            AND stock_month IS NOT NULL AND stock_year IS NOT NULL,
        count(*),
        count(DISTINCT t)
    FROM stock_gaps AS t
    GROUP BY store, itemid, stock_month, stock_year
    UNION ALL
    SELECT 'item_catalog', item_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM item_catalog AS t
    GROUP BY item_id
    UNION ALL
    SELECT
        'forecast_requests',
        date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL,
        count(*),
        count(DISTINCT t)
    FROM (SELECT * EXCLUDE (request_id) FROM forecast_requests) AS t
    GROUP BY date_block_num, shop_id, item_id
)
SELECT
    table_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(n) FILTER (NOT complete), 0) AS BIGINT) AS n_null_key,
    count(*) FILTER (complete) AS n_keys,
    count(*) FILTER (complete AND n > 1) AS n_repeated,
    count(*) FILTER (complete AND variants > 1) AS n_conflicting,
    coalesce(max(n) FILTER (complete), 0) AS max_rows
FROM (VALUES ('shop_sales'), ('stock_gaps'), ('item_catalog'), ('forecast_requests'))
    AS audited (table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
