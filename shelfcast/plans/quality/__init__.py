"""Data quality checks on the input tables before joining or modelling."""
