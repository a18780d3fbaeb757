WITH joined AS (
    SELECT g.store, g.days_with_0_balance, c.item_id, c.item_category_id, c.item_category
    FROM shop_sales AS s
    LEFT JOIN stock_gaps AS g
        ON g.store = s.shop_id AND g.itemid = s.item_id
        AND g.stock_month = s.sale_month AND g.stock_year = s.sale_year
    LEFT JOIN item_catalog AS c ON c.item_id = CAST(s.item_id AS VARCHAR)
),
counted (column_name, n_rows, n_matched, n_filled) AS (
    SELECT 'days_with_0_balance', count(*), count(store), count(days_with_0_balance) FROM joined
    UNION ALL
    SELECT 'item_category_id', count(*), count(item_id), count(item_category_id) FROM joined
    UNION ALL
    SELECT 'item_category', count(*), count(item_id), count(item_category) FROM joined
)
SELECT
    column_name,
    (SELECT count(*) FROM shop_sales) AS n_sales,
    n_rows,
    n_rows - n_matched AS n_unmatched,
    n_rows - n_filled AS n_null,
    100 * n_null / nullif(n_rows, 0) AS null_pct
FROM counted
