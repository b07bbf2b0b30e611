"""Jobs that build, load, audit, archive and publish the warehouse, and their reference SQL."""
