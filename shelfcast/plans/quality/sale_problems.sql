SELECT row_id, 'missing_value' AS problem
FROM shop_sales
WHERE row_id NOT IN (SELECT row_id FROM shop_sales WHERE COLUMNS(*) IS NOT NULL)
UNION ALL
SELECT row_id, 'negative_units' FROM shop_sales WHERE item_cnt_day < 0
UNION ALL
SELECT row_id, 'nonpositive_price' FROM shop_sales WHERE item_price <= 0
UNION ALL
SELECT row_id, 'wrong_period'
FROM shop_sales
WHERE date_block_num <> 12 * (year(sale_date) - 2018) + month(sale_date) - 1
