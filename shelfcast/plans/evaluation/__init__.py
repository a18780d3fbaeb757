"""Error metrics and error analysis for baseline models that need no training."""
