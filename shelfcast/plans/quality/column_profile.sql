WITH declared AS (
    SELECT
        table_name,
        column_name,
        CASE
            WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(data_type)
        END AS data_type,
        CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns
    FROM information_schema.columns
    WHERE table_name IN ('shop_sales', 'stock_gaps', 'item_catalog', 'forecast_requests')
),
cells AS (
    SELECT 'shop_sales' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_gaps', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stock_gaps)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'item_catalog', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item_catalog)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'forecast_requests', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM forecast_requests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    data_type,
    data_type IN ('bigint', 'int', 'double') AS is_numeric,
    count(cells.column_name) AS n_rows,
    n_columns,
    count(cell) AS non_null,
    100 * (n_rows - non_null) / nullif(n_rows, 0) AS null_pct,
    count(DISTINCT cell) AS n_distinct
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, n_columns
