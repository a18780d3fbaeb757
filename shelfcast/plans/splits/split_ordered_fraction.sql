SELECT
    row_id,
    row_pos,
    CASE WHEN count(*) OVER () - row_pos <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END
        AS split
FROM {{numbered_sales}}
