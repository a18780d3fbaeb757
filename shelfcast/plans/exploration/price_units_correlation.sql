WITH names (name, place) AS (VALUES ('item_price', 1), ('item_cnt_day', 2), ('discamount', 3)),
sales AS (SELECT [item_price, item_cnt_day, discamount] AS v FROM shop_sales)
SELECT
    a.name AS col_a,
    b.name AS col_b,
    count(v) AS n,
    CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
        THEN corr(v[a.place], v[b.place])
    END AS r
FROM names AS a
JOIN names AS b ON true
LEFT JOIN sales ON v[a.place] IS NOT NULL AND v[b.place] IS NOT NULL
GROUP BY a.name, b.name
