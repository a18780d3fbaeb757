SELECT
    row_id,
    item_price,
    last_value(item_price IGNORE NULLS) OVER (ORDER BY row_pos) AS filled_table,
    CASE WHEN item_id IS NULL THEN item_price
        ELSE last_value(item_price IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY row_pos)
    END AS filled_item
FROM {{numbered_sales}}
