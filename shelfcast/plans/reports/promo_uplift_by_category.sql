WITH placed AS (
    SELECT DISTINCT
        s.row_id, s.promo, s.item_cnt_day, coalesce(c.item_category_id, -1) AS item_category_id
    FROM shop_sales AS s
    LEFT JOIN item_catalog AS c ON c.item_id = CAST(s.item_id AS VARCHAR)
    WHERE s.item_cnt_day IS NOT NULL AND s.promo IN (0, 1)
)
SELECT
    item_category_id,
    count(*) FILTER (promo = 1) AS n_promo,
    count(*) FILTER (promo = 0) AS n_regular,
    avg(item_cnt_day) FILTER (promo = 1) AS mean_promo,
    avg(item_cnt_day) FILTER (promo = 0) AS mean_regular,
    mean_promo / nullif(mean_regular, 0) AS uplift
FROM placed
GROUP BY item_category_id
