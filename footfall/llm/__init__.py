"""Operators that turn raw text into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:
null text is treated as empty, rows with a null ``doc_id`` are dropped, text is never truncated,
extra columns are ignored regardless of name, and empty input produces empty output.
Each operator documents how it handles ties and duplicate rows.
"""

from pyspark import cloudpickle

import footfall

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(footfall)
