WITH fences AS {{outlier_chain_bounds}}
SELECT s.* EXCLUDE (loaded_at)
FROM shop_sales AS s
JOIN fences AS p ON p.step_no = 1 AND s.item_price BETWEEN p.fence_low AND p.fence_high
JOIN fences AS d ON d.step_no = 2 AND s.discamount BETWEEN d.fence_low AND d.fence_high
JOIN fences AS t ON t.step_no = 3 AND s.promo_time BETWEEN t.fence_low AND t.fence_high
