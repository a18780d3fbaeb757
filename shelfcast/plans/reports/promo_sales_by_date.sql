SELECT sale_date, coalesce(sum(item_cnt_day), 0) AS units
FROM shop_sales
WHERE sale_date IS NOT NULL AND promo = 1
GROUP BY sale_date
