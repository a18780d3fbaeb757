SELECT
    sale_date,
    count(*) AS n_rows,
    coalesce(sum(item_cnt_day), 0) AS units,
    coalesce(sum(item_cnt_day) FILTER (promo = 1), 0) AS promo_units
FROM shop_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
