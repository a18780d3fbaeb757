SELECT
    row_id, sale_date, date_block_num, shop_id, item_id, brand_id, item_cnt_day,
    coalesce(days_with_0_balance, 0) AS days_with_0_balance,
    item_category_id,
    category_name
FROM {{joined_sales}}
