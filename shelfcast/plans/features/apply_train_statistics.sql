WITH shops AS (
    SELECT
        shop_id,
        count(DISTINCT item_id) AS unique_items_per_shop,
        coalesce(sum(item_cnt_day), 0) AS total_sales_per_shop
    FROM shop_sales
    WHERE date_block_num < 25
    GROUP BY shop_id
),
brands AS (
    SELECT
        brand_id,
        count(DISTINCT item_id) AS unique_items_per_brand,
        coalesce(sum(item_cnt_day), 0) AS total_sales_per_brand,
        avg(item_price) AS avg_price_per_brand,
        avg(discamount) AS avg_discount_per_brand
    FROM shop_sales
    WHERE date_block_num < 25
    GROUP BY brand_id
)
SELECT *
FROM (SELECT row_id, shop_id, brand_id FROM shop_sales WHERE date_block_num = 25)
LEFT JOIN shops USING (shop_id)
LEFT JOIN brands USING (brand_id)
