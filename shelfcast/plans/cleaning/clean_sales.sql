SELECT
    * EXCLUDE (category_name),
    CAST(dense_rank() OVER (ORDER BY category_name) - 1 AS INTEGER) AS item_category
FROM {{joined_sales}}
