"""Holdout splits and cross-validation folds for the sales data."""
