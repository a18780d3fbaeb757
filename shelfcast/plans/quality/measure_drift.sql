WITH measured AS (
    UNPIVOT (
        SELECT
            date_block_num = 25 AS recent, item_cnt_day, item_price, discamount,
            CAST(promo_time AS DOUBLE) AS promo_time, size_disc
        FROM shop_sales
        WHERE date_block_num <= 25
    )
    ON item_cnt_day, item_price, discamount, promo_time, size_disc
    INTO NAME column_name VALUE amount
),
ranked AS (
    SELECT
        *,
        count(*) FILTER (NOT recent) OVER up_to
            / nullif(count(*) FILTER (NOT recent) OVER whole, 0) AS earlier_share,
        count(*) FILTER (recent) OVER up_to
            / nullif(count(*) FILTER (recent) OVER whole, 0) AS recent_share
    FROM measured
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY amount)
)
SELECT
    column_name,
    count(*) FILTER (NOT recent) AS n_earlier,
    count(*) FILTER (recent) AS n_recent,
    avg(amount) FILTER (NOT recent) AS mean_earlier,
    avg(amount) FILTER (recent) AS mean_recent,
    max(abs(earlier_share - recent_share)) AS distance
FROM ranked
GROUP BY column_name
