"""Jobs that merge and audit incoming fact batches, and their reference SQL."""
