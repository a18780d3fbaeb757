SELECT * EXCLUDE (loaded_at)
FROM shop_sales
WHERE sale_date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_date, shop_id, item_id ORDER BY loaded_at DESC, row_id DESC
) = 1
