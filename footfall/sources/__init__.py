"""Data sources and sinks: input directories, topics, Parquet tables and databases."""
