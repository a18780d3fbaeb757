SELECT * EXCLUDE (loaded_at) REPLACE (CAST(row_pos AS INTEGER) AS row_pos)
FROM {{numbered_sales}}
WHERE row_pos < 7
