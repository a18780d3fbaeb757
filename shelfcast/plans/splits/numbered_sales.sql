SELECT row_number() OVER (ORDER BY sale_date NULLS LAST, row_id) - 1 AS row_pos, *
FROM shop_sales
