"""Built-in jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Each subpackage has a ``jobs`` module. Jobs that write output take a ``folder``, which defaults to
a new directory under ``spark.checkpoint.dir``. Most jobs have a DuckDB query of the same name
alongside them that independently defines the expected result.
"""
