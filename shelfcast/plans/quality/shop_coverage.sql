WITH sales AS (SELECT shop_id, count(*) AS n FROM shop_sales GROUP BY shop_id),
stock AS (SELECT store, count(*) AS n FROM stock_gaps GROUP BY store)
SELECT
    coalesce(sales.shop_id, stock.store) AS shop_id,
    coalesce(sales.n, 0) AS sales_rows,
    coalesce(stock.n, 0) AS stock_rows,
    sales_rows > 0 AND stock_rows > 0 AS in_both
FROM sales
FULL JOIN stock ON sales.shop_id IS NOT DISTINCT FROM stock.store
