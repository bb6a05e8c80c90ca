"""Models trained on historical statistics and subscriber behaviour."""
