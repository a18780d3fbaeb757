WITH grouped AS (
    SELECT 'all' AS group_kind, 0::BIGINT AS group_id, * FROM shop_sales
    UNION ALL SELECT 'shop', shop_id, * FROM shop_sales
    UNION ALL SELECT 'brand', brand_id, * FROM shop_sales
), daily AS (
    SELECT group_kind, group_id, sale_date, sum(item_cnt_day) AS units,
           coalesce(sum(item_cnt_day) FILTER (promo = 1), 0) AS promo_units,
           coalesce(sum(item_cnt_day) FILTER (spec_promo = 1), 0) AS special_units
    FROM grouped
    WHERE group_id IS NOT NULL AND sale_date IS NOT NULL AND item_cnt_day IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER history AS n_days, quantile_cont(units, [0.25, 0.5, 0.75]) OVER history AS q
    FROM daily
    WINDOW history AS (
        PARTITION BY group_kind, group_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
), peaks AS (
    SELECT *,
           sale_date - (row_number() OVER (PARTITION BY group_kind, group_id ORDER BY sale_date))::INT AS run
    FROM compared
    WHERE n_days = 28 AND units > q[3] + 1.5 * (q[3] - q[1])
)
SELECT group_kind, group_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       first(sale_date ORDER BY units DESC, sale_date) AS top_date, sum(units) AS units,
       sum(q[2]) AS usual_units, sum(promo_units) AS promo_units, sum(special_units) AS special_units
FROM peaks
GROUP BY group_kind, group_id, run
