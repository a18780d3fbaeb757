WITH by_price AS (
    SELECT
        item_price AS v, discamount, promo_time,
        quantile_cont(item_price, 0.25) OVER () AS q1,
        quantile_cont(item_price, 0.75) OVER () AS q3
    FROM shop_sales
),
by_discount AS (
    SELECT
        discamount AS v, promo_time,
        quantile_cont(discamount, 0.25) OVER () AS q1,
        quantile_cont(discamount, 0.75) OVER () AS q3
    FROM by_price AS p
    WHERE p.v BETWEEN p.q1 - 1.5 * (p.q3 - p.q1) AND p.q3 + 1.5 * (p.q3 - p.q1)
),
by_length AS (
    SELECT
        promo_time AS v,
        quantile_cont(promo_time, 0.25) OVER () AS q1,
        quantile_cont(promo_time, 0.75) OVER () AS q3
    FROM by_discount AS d
    WHERE d.v BETWEEN d.q1 - 1.5 * (d.q3 - d.q1) AND d.q3 + 1.5 * (d.q3 - d.q1)
),
entering AS (
    SELECT 1 AS step_no, v, q1, q3 FROM by_price
    UNION ALL
    SELECT 2, v, q1, q3 FROM by_discount
    UNION ALL
    SELECT 3, v, q1, q3 FROM by_length
)
SELECT
    step_no,
    column_name,
    count(entering.step_no) AS n_in,
    q1,
    q3,
    q1 - 1.5 * (q3 - q1) AS fence_low,
    q3 + 1.5 * (q3 - q1) AS fence_high,
    count(*) FILTER (v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_kept
FROM (VALUES (1, 'item_price'), (2, 'discamount'), (3, 'promo_time'))
    AS steps (step_no, column_name)
LEFT JOIN entering USING (step_no)
GROUP BY step_no, column_name, q1, q3
