-- Units lie on a stack per shop and item. A sale keeps the part of it that the stack never sinks below.
WITH totals AS (
    SELECT *, sum(coalesce(item_cnt_day, 0)) OVER (PARTITION BY pile ORDER BY sale_date, row_id) AS total
    FROM (
        SELECT *, (shop_id, item_id,
                   CASE WHEN shop_id IS NULL OR item_id IS NULL OR sale_date IS NULL THEN row_id END) AS pile
        FROM shop_sales
    )
), heights AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY pile ORDER BY sale_date, row_id)) AS height
    FROM totals
), steps AS (
    SELECT *,
           lag(height, 1, 0) OVER (PARTITION BY pile ORDER BY sale_date, row_id) AS height_before,
           min(height) OVER (PARTITION BY pile ORDER BY sale_date DESC, row_id DESC) AS lowest_ahead
    FROM heights
)
SELECT row_id, shop_id, item_id, item_cnt_day,
       CASE WHEN item_cnt_day IS NOT NULL THEN greatest(0, lowest_ahead - height_before) END AS net_units,
       CASE WHEN item_cnt_day IS NOT NULL THEN greatest(0, -item_cnt_day - height_before) END AS unmatched_units
FROM steps
