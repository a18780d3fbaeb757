SELECT segment, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS mean_error
FROM (
    SELECT e, unnest(['all', CASE WHEN promo = 1 THEN 'promo' ELSE 'regular' END]) AS segment
    FROM {{item_mean_errors}}
)
GROUP BY segment
