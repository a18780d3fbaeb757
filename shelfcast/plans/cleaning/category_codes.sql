SELECT
    coalesce(c.item_category, 'unknown') AS category_name,
    CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS code,
    count(*) AS n_rows
FROM shop_sales AS s
LEFT JOIN item_catalog AS c ON c.item_id = CAST(s.item_id AS VARCHAR)
GROUP BY category_name
