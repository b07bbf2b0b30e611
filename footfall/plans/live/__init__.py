"""Streaming analytics jobs and their reference SQL."""
