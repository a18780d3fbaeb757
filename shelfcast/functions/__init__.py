"""Null-preserving column expressions that use only built-in Spark functions."""
