"""Footfall: a clickstream warehouse for web shops, built on PySpark."""

__version__ = "0.1.0"
