"""Helpers for inspecting DataFrame physical plans and stored job output."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class EvaluationCounter:
    """Wraps a column in an identity UDF that counts how many values Spark evaluates."""

    def __init__(self, spark: SparkSession, data_type: str) -> None:
        self.passed = accumulator = spark.sparkContext.accumulator(0)

        def count_evaluation(value):
            accumulator.add(1)
            return value

        self._pass_on = F.udf(count_evaluation, data_type)

    def __call__(self, column: Column) -> Column:
        return self._pass_on(column)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final plan after adaptive query execution."""
    df.collect()
    return get_query_plan(df, "simple").partition("== Initial Plan ==")[0]


def read_stored_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read the rows from all writes to a table, inferring the schema."""
    return spark.read.parquet(f"{root}/{table_name}/shelf=*/write=*")


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that are inputs to a shuffle."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}
