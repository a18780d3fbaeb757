SELECT column_name, v
FROM {{sale_values}}
WHERE v IS NOT NULL
    AND column_name IN ('item_cnt_day', 'item_price', 'discamount', 'promo_time', 'size_disc')
