SELECT
    'stock_gaps' AS other_table,
    (SELECT count(DISTINCT item_id) FROM shop_sales) AS n_sold,
    count(DISTINCT itemid) AS n_other,
    count(DISTINCT itemid) FILTER (itemid IN (SELECT item_id FROM shop_sales)) AS n_common
FROM stock_gaps
UNION ALL
SELECT
    'item_catalog',
    (SELECT count(DISTINCT item_id) FROM shop_sales),
    count(DISTINCT item_id),
    count(DISTINCT item_id) FILTER (item_id IN (SELECT CAST(item_id AS VARCHAR) FROM shop_sales))
FROM item_catalog
