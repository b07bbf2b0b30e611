"""Jobs that compute approximate results from sketches."""
