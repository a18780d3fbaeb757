WITH points AS (
    SELECT axis, x, e, min(x) OVER same_axis AS lo, max(x) OVER same_axis AS hi
    FROM {{item_mean_errors}}
    UNPIVOT (x FOR axis IN (predicted, actual))
    WINDOW same_axis AS (PARTITION BY axis)
)
SELECT
    axis,
    CAST(
        CASE WHEN lo = hi THEN 0 ELSE least(floor(30 * (x - lo) / (hi - lo) + 1e-9), 29) END
        AS INTEGER
    ) AS bin_no,
    count(*) AS n,
    avg(x) AS mean_value,
    avg(e) AS mean_error,
    stddev_samp(e) AS std_error
FROM points
GROUP BY axis, bin_no
