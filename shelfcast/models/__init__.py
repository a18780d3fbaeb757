"""Spark MLlib tree ensembles, validation, hyperparameter tuning and baseline models."""
