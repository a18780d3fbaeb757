SELECT column_name, v
FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_id, sale_date, loaded_at)) AS DOUBLE) FROM shop_sales)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
