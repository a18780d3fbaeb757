SELECT
    request_id, date_block_num, shop_id, item_id,
    3 AS sale_month,
    0::BIGINT AS brand_id,
    1::DOUBLE AS item_price,
    0::DOUBLE AS discamount,
    0 AS promo,
    0::DOUBLE AS size_disc,
    0 AS spec_promo,
    0::DOUBLE AS days_with_0_balance,
    0 AS item_category,
    15 AS sale_day,
    3 AS day_of_week,
    12 AS week_of_year,
    0::DOUBLE AS lag_1,
    0::DOUBLE AS lag_2,
    0::DOUBLE AS rolling_mean_3,
    0::DOUBLE AS log_item_price
FROM forecast_requests
