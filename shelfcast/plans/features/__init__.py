"""Feature engineering for the daily and monthly models, and the feature stage table."""
