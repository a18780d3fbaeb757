WITH candidates AS (
    SELECT f.* EXCLUDE (row_id, split), s.promo_time, s.sale_year, s.sale_week
    FROM {{feature_table}} AS f
    JOIN shop_sales AS s ON s.row_id = f.row_id
),
names AS (
    SELECT name
    FROM (SELECT count(COLUMNS(* EXCLUDE (row_pos))) FROM candidates)
    UNPIVOT (n FOR name IN (COLUMNS(*)))
),
cells AS (
    SELECT *
    FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM candidates)
    UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (row_pos))))
),
pairs AS (
    SELECT
        a.name AS name_a,
        b.name AS name_b,
        count(*) AS n,
        CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
    FROM cells AS a
    JOIN cells AS b ON a.row_pos = b.row_pos
    GROUP BY a.name, b.name
)
SELECT a.name AS col_a, b.name AS col_b, coalesce(n, 0) AS n, r
FROM names AS a
JOIN names AS b ON true
LEFT JOIN pairs ON name_a = a.name AND name_b = b.name
