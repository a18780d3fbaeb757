SELECT
    s.* EXCLUDE (loaded_at),
    g.days AS days_with_0_balance,
    coalesce(c.item_category_id, -1) AS item_category_id,
    coalesce(c.item_category, 'unknown') AS category_name
FROM shop_sales AS s
LEFT JOIN {{stock_days}} AS g
    ON g.store = s.shop_id AND g.itemid = s.item_id
    AND g.stock_month = s.sale_month AND g.stock_year = s.sale_year
LEFT JOIN item_catalog AS c ON c.item_id = CAST(s.item_id AS VARCHAR)
