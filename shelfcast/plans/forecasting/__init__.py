"""Backtests and forecast files."""
