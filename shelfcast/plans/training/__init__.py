"""Training, comparing, tuning and explaining the daily model."""
