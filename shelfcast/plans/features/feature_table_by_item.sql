SELECT * EXCLUDE (table_mean) RENAME (item_mean AS rolling_mean_3)
FROM {{features_with_both_means}}
