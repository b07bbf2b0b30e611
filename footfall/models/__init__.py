"""Models trained on event data."""
