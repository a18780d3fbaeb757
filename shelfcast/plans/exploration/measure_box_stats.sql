WITH cells AS {{measure_values}},
boxes AS (
    SELECT
        column_name,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS q2,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lo,
        q3 + 1.5 * (q3 - q1) AS hi
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name, count(*) AS n, q1, q2, q3,
    min(v) FILTER (v BETWEEN lo AND hi) AS whisker_low,
    max(v) FILTER (v BETWEEN lo AND hi) AS whisker_high,
    count(*) FILTER (v NOT BETWEEN lo AND hi) AS n_outliers
FROM cells
JOIN boxes USING (column_name)
GROUP BY column_name, q1, q2, q3
