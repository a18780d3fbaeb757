SELECT
    row_id,
    CAST(dense_rank() OVER (ORDER BY shop_id::VARCHAR NULLS LAST) - 1 AS INTEGER) AS shop_code,
    CAST(dense_rank() OVER (ORDER BY item_id::VARCHAR NULLS LAST) - 1 AS INTEGER) AS item_code,
    CAST(dense_rank() OVER (ORDER BY brand_id::VARCHAR NULLS LAST) - 1 AS INTEGER) AS brand_code
FROM shop_sales
