SELECT *, CAST(row_number() OVER (ORDER BY round(r, 9), col_a, col_b) AS INTEGER) AS pair_no
FROM {{feature_correlation_matrix}}
WHERE col_a < col_b AND r > 0.8
