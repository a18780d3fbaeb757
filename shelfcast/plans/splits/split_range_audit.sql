WITH placed AS (
    SELECT sale_date, date_block_num, greatest(date_block_num, 23) - 22 AS place
    FROM shop_sales
    WHERE date_block_num <= 25
)
SELECT
    ['train', 'val', 'test'][place] AS split,
    count(*) AS n_rows,
    min(date_block_num) AS first_period,
    max(date_block_num) AS last_period,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    count(*) FILTER (
        sale_date <= (SELECT max(e.sale_date) FROM placed AS e WHERE e.place < p.place)
    ) AS n_overlap
FROM placed AS p
GROUP BY place
