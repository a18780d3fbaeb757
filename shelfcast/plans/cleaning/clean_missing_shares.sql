SELECT
    column_name,
    n_rows,
    n_rows - n_filled AS n_null,
    100 * n_null / nullif(n_rows, 0) AS null_pct
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {{clean_sales}})
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
