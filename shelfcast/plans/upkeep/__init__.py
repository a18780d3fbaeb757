"""Incremental table maintenance as new sales batches arrive."""
