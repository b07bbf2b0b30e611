"""DataFrame analytics over the topic, the document collection and the fact table."""
