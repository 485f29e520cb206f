"""Model evaluation metrics and score-based decisions."""
