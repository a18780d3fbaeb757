WITH labelled AS (
    SELECT
        item_cnt_day AS y, shop_id AS shop_mean, brand_id AS brand_mean, item_id AS item_mean,
        row_number() OVER (ORDER BY sale_date NULLS LAST, row_id) - 1 AS row_pos
    FROM shop_sales
    WHERE item_cnt_day IS NOT NULL
),
folds AS (SELECT count(*) AS n, count(*) // 4 AS t, unnest(range(3)) AS fold FROM labelled),
placed AS (
    SELECT candidate, id, fold, y, row_pos < n - (3 - fold) * t AS trains
    FROM labelled UNPIVOT INCLUDE NULLS (id FOR candidate IN (shop_mean, brand_mean, item_mean))
    JOIN folds ON row_pos < n - (2 - fold) * t AND t > 0
),
errors AS (
    SELECT
        candidate, fold, trains,
        y - coalesce(
            avg(y) FILTER (trains AND id IS NOT NULL) OVER (PARTITION BY candidate, fold, id),
            avg(y) FILTER (trains) OVER (PARTITION BY candidate, fold)
        ) AS e
    FROM placed
),
per_fold AS (
    SELECT
        candidate,
        sqrt(avg(e * e) FILTER (trains)) AS on_train,
        sqrt(avg(e * e) FILTER (NOT trains)) AS on_val,
        avg(abs(e)) FILTER (NOT trains) AS absolute
    FROM errors
    GROUP BY candidate, fold
)
SELECT
    candidate,
    avg(on_train) AS train_rmse,
    avg(on_val) AS val_rmse,
    avg(absolute) AS val_mae,
    val_rmse - train_rmse < 0.05 AS is_stable,
    row_number() OVER (
        ORDER BY
            round(val_rmse, 12),
            list_position(['shop_mean', 'brand_mean', 'item_mean'], candidate)
    ) = 1 AS is_best
FROM per_fold
GROUP BY candidate
