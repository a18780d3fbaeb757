WITH priced AS (
    SELECT shop_id, item_id, item_cnt_day AS units, item_price - coalesce(discamount, 0) AS paid
    FROM shop_sales
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND units > 0 AND paid > 0
),
centred AS (
    SELECT
        shop_id, item_id,
        ln(paid) - avg(ln(paid)) OVER pair AS x,
        ln(units) - avg(ln(units)) OVER pair AS y
    FROM priced
    WINDOW pair AS (PARTITION BY shop_id, item_id)
    QUALIFY min(paid) OVER pair < max(paid) OVER pair
),
listed AS (
    SELECT DISTINCT item_id, coalesce(item_category_id, -1) AS category FROM item_catalog
)
SELECT
    coalesce(l.category, -1) AS item_category_id,
    count(DISTINCT (c.shop_id, c.item_id)) AS n_pairs,
    count(*) AS n_sales,
    sum(x * y) / nullif(sum(x * x), 0) AS elasticity
FROM centred AS c
LEFT JOIN listed AS l ON l.item_id = CAST(c.item_id AS VARCHAR)
GROUP BY ALL
