"""Document profiling and cleaning jobs and their reference SQL."""
