"""JDBC access to a relational database: PostgreSQL 15 or later, or embedded Derby."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import replace
from functools import partial, wraps
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.rules import any_of
from footfall.schema import POSITION_FIELDS, TableSpec
from footfall.session import is_single_process
from footfall.sources.tables import Table
from footfall.sources.workspace import materialize, new_folder

SETTINGS_PREFIX = "spark.footfall.database"
MAX_CONNECTIONS = 8
INSERT_BATCH_ROWS = 5_000
WRITE_ATTEMPTS = 3

# Each table's high-water mark, which records how much of its source has been published.
PUBLISHED_MARKS = TableSpec(
    "published_marks",
    {"name": "string", "mark": "string"},
    ("name",),
    max_lengths={"name": 100},
)

_DERBY_MAX_VARCHAR = 32_672
# Suppress the log file in the working directory; size the page cache for the fact table's indexes.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "32000",
}

log = logging.getLogger(__name__)


def _retry_on_failure(write: Callable[..., None]) -> Callable[..., None]:
    """Retry a write if one of its Spark jobs fails.

    A task that is lost just after committing hits duplicate keys when Spark reruns it.
    The decorated writes start from the current database state, so retrying the write recovers.
    """

    @wraps(write)
    def wrapper(*args, **kwargs) -> None:
        for _ in range(WRITE_ATTEMPTS - 1):
            try:
                return write(*args, **kwargs)
            except Py4JJavaError:
                log.warning(
                    "A database write failed and is tried again.", exc_info=True
                )
        return write(*args, **kwargs)

    return wrapper


def is_database_configured(spark: SparkSession) -> bool:
    """Return True if the session configuration has a database URL."""
    return bool(spark.conf.get(f"{SETTINGS_PREFIX}.url", None))


class Database:
    """A client for one database. ``properties`` are JDBC properties such as user and password."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_settings(cls, spark: SparkSession, required: bool = False) -> "Database":
        """The database named by ``spark.footfall.database.url``, ``.user`` and ``.password``.

        Without an address, a new embedded one, unless the address is ``required``.
        """
        names = ("url", "user", "password")
        settings = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None) for name in names
        }
        configured = {name: value for name, value in settings.items() if value}
        if "url" in configured:
            return cls(spark, configured.pop("url"), configured)
        if required:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}.url to the database's JDBC address."
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-process Derby database. It opens no port, so only local tasks can use it."""
        if not is_single_process(spark):
            raise ValueError(
                f"Executors cannot reach an embedded database: set {SETTINGS_PREFIX}.url."
            )
        for name, value in _DERBY_PROPERTIES.items():
            spark._jvm.System.getProperties().putIfAbsent(name, value)
        folder = urlsplit(new_folder(spark, "database"))
        storage = "directory" if folder.scheme in ("", "file") else "memory"
        return cls(spark, f"jdbc:derby:{storage}:{folder.path};create=true")

    def create_table(self, spec: TableSpec) -> None:
        """Create a table with its key, NOT NULL and length constraints if it does not exist."""
        foreign_keys = [
            f'FOREIGN KEY ("{name}") REFERENCES "{table}" ("{name}")'
            for name, table in spec.foreign_keys.items()
        ]
        if not self._has_table(spec.name):
            self._create(spec.name, spec, foreign_keys)

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self._url, f"({sql}) AS q", properties=self._properties
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first key column, or first column."""
        key = f'"{next(iter(spec.key or spec.columns))}"'
        table = f'"{spec.name}"'
        min_key, max_key = (
            self._value(f"SELECT {agg}({key}) FROM {table}") for agg in ("MIN", "MAX")
        )
        if min_key is None:
            return self.spark.read.jdbc(self._url, table, properties=self._properties)
        if isinstance(min_key, str):
            bounds = [f"'{digit:x}'" for digit in range(0, 16, 16 // MAX_CONNECTIONS)][
                1:
            ]
        else:
            bounds = list(
                range(min_key, max_key + 1, (max_key - min_key) // MAX_CONNECTIONS + 1)
            )
        predicates = [
            f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
        ]
        predicates += [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            f"{key} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )

    @_retry_on_failure
    def upsert(self, df: DataFrame, spec: TableSpec) -> None:
        """Upsert rows, which must be unique by key. Only new and changed rows are written."""
        row_struct = F.struct(*spec.columns)
        existing_df = self.read(spec).select(*spec.key, row_struct.alias("_stored"))
        needs_merge = F.col("_stored").isNotNull()
        if self._is_derby:
            # Spark sends null strings to Derby as CLOBs, which a VARCHAR column rejects.
            needs_merge |= any_of([F.col(name).isNull() for name in spec.columns])
        changes_df = materialize(
            df.join(existing_df, list(spec.key), "left")
            .filter(~row_struct.eqNullSafe(F.col("_stored")))
            .select(*spec.columns, needs_merge.alias("_merge"))
        )
        insert_df = changes_df.filter(~F.col("_merge"))
        merge_df = changes_df.filter("_merge")
        if not insert_df.isEmpty():
            self._insert(insert_df.drop("_merge"), spec.name)
        if not merge_df.isEmpty():
            with self._staged(merge_df, spec) as staging:
                self.execute(self._merge_statement(spec, staging))

    def remove_absent(self, df: DataFrame, spec: TableSpec) -> None:
        """Delete the rows whose key is not in ``df``. The key must be a single column."""
        (key,) = spec.key
        delete_df = materialize(self.read(spec).join(df, key, "left_anti"))
        if not delete_df.isEmpty():
            with self._staged(delete_df, spec) as staging:
                keys_query = f'SELECT "{key}" FROM "{staging}"'
                self.execute(
                    f'DELETE FROM "{spec.name}" WHERE "{key}" IN ({keys_query})'
                )

    def mark_of(self, spec: TableSpec) -> str | None:
        """Return the high-water mark stored with the table's last write."""
        self.create_table(PUBLISHED_MARKS)
        name = _quote_literal(spec.name)
        return self._value(
            f'SELECT MAX("mark") FROM "{PUBLISHED_MARKS.name}" WHERE "name" = {name}'
        )

    def set_mark(self, spec: TableSpec, mark: str, *statements: str) -> None:
        """Run the statements and store the table's high-water mark in one transaction."""
        self.execute(
            *statements,
            f'DELETE FROM "{PUBLISHED_MARKS.name}" WHERE "name" = {_quote_literal(spec.name)}',
            f'INSERT INTO "{PUBLISHED_MARKS.name}" VALUES ({_quote_literal(spec.name)}, {_quote_literal(mark)})',
        )

    @_retry_on_failure
    def add(
        self,
        df: DataFrame,
        spec: TableSpec,
        measure: str,
        mark: str,
        overwrite: bool = False,
    ) -> None:
        """Insert new keys and increment ``measure`` on existing ones, unless already at ``mark``.

        A row that a negative delta reduces to zero is deleted. ``overwrite`` empties the table first.
        """
        if self.mark_of(spec) == mark:
            return
        with self._staged(df, spec) as staging:
            merge_sql = self._merge_statement(spec, staging, additive=measure)
            self.set_mark(
                spec, mark, *_build_reset_statements(spec, overwrite), merge_sql
            )

    @_retry_on_failure
    def extend(
        self, df: DataFrame, spec: TableSpec, mark: str, overwrite: bool = False
    ) -> None:
        """Insert rows unless the table is already at ``mark``; ``overwrite`` empties it first.

        If the table has no key, rows must include their topic position, which prevents a retried
        task from staging duplicates.
        """
        if self.mark_of(spec) == mark:
            return
        keyed_spec = replace(
            spec,
            columns={**POSITION_FIELDS, **spec.columns},
            key=tuple(POSITION_FIELDS),
        )
        select_list = ", ".join(
            f'CAST("{n}" AS {self._sql_type(spec, n)})' for n in spec.columns
        )
        with self._staged(df, spec if spec.key else keyed_spec) as staging:
            insert_sql = (
                f'INSERT INTO "{spec.name}" SELECT {select_list} FROM "{staging}"'
            )
            self.set_mark(
                spec, mark, *_build_reset_statements(spec, overwrite), insert_sql
            )

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            batchsize=INSERT_BATCH_ROWS, numPartitions=MAX_CONNECTIONS
        )
        writer.jdbc(self._url, f'"{table}"', "append", self._properties)

    def _merge_statement(
        self, spec: TableSpec, staging: str, additive: str | None = None
    ) -> str:
        source_exprs = {
            name: f'CAST(s."{name}" AS {self._sql_type(spec, name)})'
            for name in spec.columns
        }
        merge_condition = " AND ".join(f't."{name}" = s."{name}"' for name in spec.key)
        assignments = [
            (
                f'"{name}" = t."{name}" + {value}'
                if name == additive
                else f'"{name}" = {value}'
            )
            for name, value in source_exprs.items()
            if name not in spec.key
        ]
        delete_condition = f's."{additive}" < 0 AND t."{additive}" + s."{additive}" = 0'
        delete_clause = (
            f" WHEN MATCHED AND {delete_condition} THEN DELETE" if additive else ""
        )
        return (
            f'MERGE INTO "{spec.name}" t USING "{staging}" s ON {merge_condition}{delete_clause}'
            f" WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}"
            f" WHEN NOT MATCHED THEN INSERT ({_quote_identifiers(source_exprs)}) VALUES ({', '.join(source_exprs.values())})"
        )

    @contextmanager
    def _staged(self, df: DataFrame, spec: TableSpec) -> Iterator[str]:
        """Load the rows into a staging table, yield its name, and drop it on exit."""
        name = f"staging_{uuid.uuid4().hex}"
        self._create(name, spec, staging=True)
        try:
            self._insert(df.select(*spec.columns), name)
            yield name
        finally:
            self.execute(f'DROP TABLE "{name}"')

    def _create(
        self,
        table: str,
        spec: TableSpec,
        constraints: Iterable[str] = (),
        staging: bool = False,
    ) -> None:
        columns = [
            f'"{name}" {self._sql_type(spec, name, staging)}'
            + (" NOT NULL" if name in (*spec.key, *spec.required) else "")
            for name in spec.columns
        ]
        primary_key = (
            [f"PRIMARY KEY ({_quote_identifiers(spec.key)})"] if spec.key else []
        )
        body = ", ".join([*columns, *primary_key, *constraints])
        self.execute(f'CREATE TABLE "{table}" ({body})')

    def _sql_type(self, spec: TableSpec, name: str, staging: bool = False) -> str:
        if spec.columns[name] != "string":
            return spec.columns[name].upper()
        max_length = spec.max_lengths.get(name)
        if not self._is_derby:
            return f"VARCHAR({max_length})" if max_length else "TEXT"
        if staging and name not in spec.key:
            return "CLOB"
        # Derby measures length in UTF-16 code units, and a code point may need two.
        return f"VARCHAR({2 * max_length if max_length else _DERBY_MAX_VARCHAR})"

    def _value(self, aggregate_query: str) -> object:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(aggregate_query)
            result_set.next()
            return result_set.getObject(1)

    def _has_table(self, name: str) -> bool:
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            with closing(result_set):
                return result_set.next()

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _quote_literal(value: str) -> str:
    return "'{}'".format(value.replace("'", "''"))


def _build_reset_statements(spec: TableSpec, overwrite: bool) -> list[str]:
    return [f'DELETE FROM "{spec.name}"'] if overwrite else []


class ParquetDatabase:
    """A Parquet-backed substitute for :class:`Database`, for append-only tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._table = partial(Table, spark, root)

    def create_table(self, spec: TableSpec) -> None:
        """Create a table if it does not exist, with types and constraints in the Parquet schema."""
        if not self._table(spec).exists():
            self._table(spec).clear()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a whole table."""
        return self._table(spec).read()

    def mark_of(self, spec: TableSpec) -> str | None:
        """Return the high-water mark stored with the table's last write."""
        return self._table(spec).state().notes.get("mark")

    def extend(
        self, df: DataFrame, spec: TableSpec, mark: str, overwrite: bool = False
    ) -> None:
        """Append rows together with their high-water mark; ``overwrite`` replaces the table."""
        if overwrite:
            self._table(spec).replace(df, {"mark": mark})
        else:
            self._table(spec).append(df, mark, {"mark": mark})
