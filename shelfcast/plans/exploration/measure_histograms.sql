WITH cells AS {{measure_values}},
ranges AS (
    SELECT
        column_name,
        min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo,
        max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi
    FROM cells
    GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(30 * (v - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM cells
    JOIN ranges USING (column_name)
    GROUP BY ALL
),
bins AS (SELECT *, CAST(unnest(range(30)) AS INTEGER) AS bin_no FROM ranges)
SELECT
    column_name,
    bins.bin_no,
    lo + bins.bin_no * (hi - lo) / 30 AS bin_low,
    lo + (bins.bin_no + 1) * (hi - lo) / 30 AS bin_high,
    coalesce(n, 0) AS n
FROM bins
LEFT JOIN counts USING (column_name, bin_no)
