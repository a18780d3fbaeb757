"""Sales totals and statistics by day, month, shop, brand and category."""
