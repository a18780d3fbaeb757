SELECT
    row_id,
    CAST(year(sale_date) AS INTEGER) AS date_year,
    CAST(month(sale_date) AS INTEGER) AS date_month,
    CAST(day(sale_date) AS INTEGER) AS date_day,
    CAST(isodow(sale_date) - 1 AS INTEGER) AS day_of_week,
    CAST(week(sale_date) AS INTEGER) AS week_of_year,
    TRY_CAST(CAST(sale_date - DATE '1970-01-01' AS HUGEINT) * 86400000000000 AS BIGINT) AS epoch_ns,
    CAST(2018 + floor(date_block_num / 12) AS INTEGER) AS period_year,
    CAST(date_block_num - 12 * floor(date_block_num / 12) + 1 AS INTEGER) AS period_month
FROM shop_sales
