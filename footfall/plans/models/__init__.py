"""Jobs that train, store and evaluate models."""
