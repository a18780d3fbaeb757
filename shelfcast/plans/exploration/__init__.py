"""Exploratory data analysis reports for the sales data."""
