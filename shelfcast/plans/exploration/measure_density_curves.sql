WITH cells AS {{measure_values}},
points AS (
    SELECT
        column_name,
        min(v) AS lo,
        max(v) AS hi,
        stddev_samp(v) * pow(count(*), -0.2) AS h,
        CAST(unnest(range(200)) AS INTEGER) AS point_no
    FROM cells
    GROUP BY column_name
    HAVING min(v) < max(v)
),
curves AS (
    SELECT column_name, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM points)
    JOIN cells USING (column_name)
    GROUP BY column_name, point_no, x
)
SELECT column_name, point_no, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
FROM curves
