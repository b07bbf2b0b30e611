"""Reporting jobs on the fact table, and their SQL queries."""
