"""Feature engineering, model fitting, scoring and evaluation."""
