SELECT
    column_name,
    count(v) AS n,
    100 * (count(cells.column_name) - n) / nullif(count(cells.column_name), 0) AS null_pct,
    avg(v) AS mean_value,
    stddev_samp(v) AS std_value,
    min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS q2,
    quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value
FROM information_schema.columns
LEFT JOIN {{sale_values}} AS cells USING (column_name)
WHERE table_name = 'shop_sales' AND column_name NOT IN ('row_id', 'sale_date', 'loaded_at')
GROUP BY column_name
