SELECT
    store, itemid, stock_month, stock_year,
    CASE WHEN regexp_full_match(days_with_0_balance, ' *-?[0-9]+(\.[0-9]+)? *')
        THEN CAST(days_with_0_balance AS DOUBLE)
    END AS days
FROM stock_gaps
