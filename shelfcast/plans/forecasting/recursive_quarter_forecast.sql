WITH requests AS (
    SELECT request_id, shop_id, item_id, (SELECT max(date_block_num) FROM shop_sales) AS p
    FROM forecast_requests
),
months AS (
    SELECT
        request_id,
        p,
        coalesce(sum(units) FILTER (date_block_num = p - 2), 0) AS m1,
        coalesce(sum(units) FILTER (date_block_num = p - 1), 0) AS m2,
        coalesce(sum(units) FILTER (date_block_num = p), 0) AS m3,
        least(greatest((m1 + m2 + m3) / 3, 0), 20) AS m4,
        least(greatest((m2 + m3 + m4) / 3, 0), 20) AS m5,
        least(greatest((m3 + m4 + m5) / 3, 0), 20) AS m6
    FROM requests
    LEFT JOIN {{monthly_totals}} USING (shop_id, item_id)
    WHERE p IS NOT NULL
    GROUP BY request_id, p
)
SELECT
    request_id,
    unnest([1, 2, 3]) AS horizon,
    unnest([p + 1, p + 2, p + 3]) AS date_block_num,
    unnest([m4, m5, m6]) AS forecast
FROM months
