"""Feature engineering and model training for fraud scoring."""
