SELECT
    row_id,
    p AS date_block_num,
    CASE WHEN p = latest THEN 'test' WHEN p < latest THEN 'train' END AS last_split,
    CASE WHEN p = latest THEN 'test' WHEN p = latest - 1 THEN 'val' WHEN p < latest THEN 'train' END
        AS relative_split,
    CASE WHEN p = 25 THEN 'test' WHEN p = 24 THEN 'val' WHEN p < 24 THEN 'train' END AS fixed_split
FROM (SELECT row_id, date_block_num AS p, max(date_block_num) OVER () AS latest FROM shop_sales)
