SELECT * EXCLUDE (item_mean) RENAME (table_mean AS rolling_mean_3)
FROM {{features_with_both_means}}
