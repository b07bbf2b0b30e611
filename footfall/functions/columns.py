"""Helpers for projecting expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project named columns through a generator so downstream filters reuse their values.

    Catalyst otherwise pushes a filter below the projection and inlines the column expressions
    into each predicate. The generator blocks this predicate pushdown.
    """
    return F.inline(F.array(F.struct(*columns)))
