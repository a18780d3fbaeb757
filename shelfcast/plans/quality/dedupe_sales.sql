SELECT min(row_id) AS row_id, * EXCLUDE (row_id, loaded_at), count(*) AS n_copies
FROM shop_sales
GROUP BY ALL
