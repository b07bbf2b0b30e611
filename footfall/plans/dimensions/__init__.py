"""Dimension maintenance jobs and their reference SQL."""
