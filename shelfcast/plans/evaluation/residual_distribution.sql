WITH errors AS (
    SELECT
        e,
        min(e) OVER () AS lo,
        max(e) OVER () AS hi,
        stddev_samp(e) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM {{item_mean_errors}}
),
against_bins AS (
    SELECT *, lo + (bin_no + 0.5) * (hi - lo) / 30 AS bin_mid
    FROM (SELECT *, CAST(unnest(range(30)) AS INTEGER) AS bin_no FROM errors WHERE lo < hi)
),
bins AS (
    SELECT
        bin_no,
        bin_mid,
        count(*) FILTER (least(floor(30 * (e - lo) / (hi - lo) + 1e-9), 29) = bin_no) AS n,
        avg(exp(-pow((bin_mid - e) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM against_bins
    GROUP BY bin_no, bin_mid
)
SELECT bin_no, bin_mid, n, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
FROM bins
