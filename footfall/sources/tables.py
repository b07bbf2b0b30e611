"""Parquet tables whose writes can be retried after a crash without duplicating or losing rows.

Each write goes to a new folder that is visible only once committed, so an interrupted write leaves
the table unchanged. Appends are idempotent: each has a label, such as a micro-batch ID, and is
skipped if that label is already committed. Files are never deleted. A table has one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schema import TableSpec, to_ddl
from footfall.session import cached, create_small_dataframe
from footfall.sizing import repartition_for_write
from footfall.sources.commits import ENTRIES_PER_FOLDER, Commit, CommitLog, Part
from footfall.sources.workspace import Folder, read_partitioned

DAY = "day"
PARTS_PER_COMPACTION = 8
MAX_APPENDS_PER_PART = 512
# A partition idle for this many writes can be fully compacted: an hour of typical micro-batches.
QUIET_WRITES = 180

_UNPARTITIONED = ""

CommitMetadata = Mapping[str, Any]
PartsByDay = Mapping[str, Sequence[Part]]


class Table:
    """A table stored in ``<root>/<spec.name>``, partitioned by the date ``day`` if given.

    ``merge`` combines rows from different writes that share a key, for example by summing counts.
    It is applied when several parts of a partition are read or compacted (merge-on-read), so an
    append writes only its own rows, and a fully compacted partition is a plain scan. The rows of a
    single write must already be merged. ``bookkeeping`` declares stored columns hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bookkeeping: Mapping[str, str] | None = None,
        day: Column | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._merge = merge
        self._stored_columns = {**spec.columns, **(bookkeeping or {})}
        self._day = {} if day is None else {DAY: day}
        self._folder = Folder(spark, self.path)
        self._log = CommitLog(self._folder)

    def state(self) -> Commit:
        """Return the latest commit, with the table's version, generation, metadata and last label."""
        return self._log.latest()

    def exists(self) -> bool:
        """Return True if any write has been committed, even an empty one."""
        return self.state().version > 0

    def has(self, label: str) -> bool:
        """Return True if an append with this label was committed since the last replace."""
        return self._log.find(label) is not None

    def read(self, snapshot: Commit | None = None) -> DataFrame:
        """Read the latest or the given snapshot. Later writes do not affect the DataFrame."""
        return self._read((snapshot or self.state()).parts).select(*self.spec.columns)

    def read_days(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read an inclusive date range with its ``day`` column, pruning all other partitions."""
        bounds = f"/{DAY}={first}", f"/{DAY}={last}"
        parts = {
            day: day_parts
            for day, day_parts in self.state().parts.items()
            if bounds[0] <= day <= bounds[1]
        }
        df = self._read(parts).select(*self.spec.columns, DAY)
        return df.filter(F.col(DAY).between(str(first), str(last)))

    def read_append(self, label: str) -> DataFrame:
        """Read the rows written by the append with this label."""
        commit = self._log.find(label)
        if commit is None:
            raise KeyError(f"{self.spec.name} has no append labelled {label!r}")
        return self._scan([commit.added]).select(*self.spec.columns)

    def read_appends(self, after: int, until: int) -> DataFrame:
        """Read the unmerged rows appended in the version range ``(after, until]``."""
        commits = map(self._log.at, range(after + 1, until + 1))
        return self._scan(filter(None, (c.added for c in commits))).select(
            *self.spec.columns
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table, keeping its commit metadata unless ``notes`` is given."""
        previous = self.state()
        part, days = self._write(df, previous.version + 1)
        parts = dict.fromkeys(days, [part])
        self._log.add(
            Commit(
                part.version,
                _generate_token(),
                parts,
                previous.notes if notes is None else notes,
            )
        )

    def clear(self) -> None:
        """Create or truncate the table, leaving no rows or commit metadata."""
        self.replace(self._scan([]), notes={})

    def append(
        self, df: DataFrame, label: str, notes: CommitMetadata | None = None
    ) -> bool:
        """Atomically append rows and metadata. Skip and return False if the label exists."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(f"{label!r} cannot be used as a label")
        if self.has(label):
            return False
        previous = self.state()
        part, days = self._write(df, previous.version + 1)
        parts = {
            **previous.parts,
            **{day: [*previous.parts.get(day, []), part] for day in days},
        }
        self._commit(previous, notes, parts=parts, label=label, added=part.folder)
        while self._rewrite(_select_parts_to_compact(self.state())):
            pass
        return True

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without writing any rows."""
        self._commit(self.state(), notes)

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys; ``df`` must be unique by key. Existing rows never change."""
        with cached(df.join(self.read(), list(self.spec.key), "left_anti")) as new_df:
            if new_df.count():
                self.append(new_df.hint("rebalance"), _generate_token())

    def compact(self) -> None:
        """Compact every partition that has several parts, so that reads need no merging."""
        self._rewrite(
            {
                day: day_parts
                for day, day_parts in self.state().parts.items()
                if len(day_parts) > 1
            }
        )

    def _rewrite(self, parts_to_compact: PartsByDay) -> bool:
        """Compact the given parts, which must be their partition's newest, into one per partition."""
        if not parts_to_compact:
            return False
        previous = self.state()
        part, days = self._write(self._read(parts_to_compact), previous.version + 1)
        parts = {
            day: day_parts[: len(day_parts) - len(parts_to_compact.get(day, []))]
            for day, day_parts in previous.parts.items()
        }
        for day in days:
            parts[day] = [
                *parts[day],
                part._replace(appends=_count_appends(parts_to_compact[day])),
            ]
        self._commit(
            previous,
            parts={day: day_parts for day, day_parts in parts.items() if day_parts},
        )
        return True

    def _commit(
        self, previous: Commit, notes: CommitMetadata | None = None, **changes: Any
    ) -> None:
        defaults = {
            "version": previous.version + 1,
            "generation": previous.generation or _generate_token(),
            "notes": {**previous.notes, **(notes or {})},
            "added": None,
        }
        self._log.add(replace(previous, **defaults | changes))

    def _read(self, parts: PartsByDay) -> DataFrame:
        def get_folders(days: Iterable[str]) -> list[str]:
            return [part.folder + day for day in days for part in parts[day]]

        days_to_merge = {day for day in parts if self._merge and len(parts[day]) > 1}
        passthrough_df = self._scan(get_folders(parts.keys() - days_to_merge))
        if not days_to_merge:
            return passthrough_df
        merged_df = self._merge(self._scan(get_folders(days_to_merge))).withColumns(
            self._day
        )
        return passthrough_df.union(merged_df.select(*passthrough_df.columns))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        columns = {**self._stored_columns, **dict.fromkeys(self._day, "date")}
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return create_small_dataframe(self.spark, [], columns)
        return read_partitioned(self.spark, to_ddl(columns), self.path, paths).select(
            *columns
        )

    def _write(self, df: DataFrame, version: int) -> tuple[Part, list[str]]:
        """Write to a new folder and return the part with its day partition subfolders."""
        folder = f"shelf={version // ENTRIES_PER_FOLDER}/write=v{version}-{_generate_token()}"
        df = df.select(
            *(
                F.col(name)
                .cast(data_type)
                .alias(name, metadata=self.spec.constraints_of(name))
                for name, data_type in self._stored_columns.items()
            )
        )
        if not self._day:
            df.write.parquet(f"{self.path}/{folder}")
            return Part(folder, version, 1), [_UNPARTITIONED]
        partitioned_df = repartition_for_write(df.withColumns(self._day), DAY)
        partitioned_df.write.partitionBy(DAY).parquet(f"{self.path}/{folder}")
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return Part(folder, version, 1), [
            f"/{name}" for name in names if name.startswith(DAY)
        ]


class UpsertTable(Table):
    """A table in which an appended row replaces the existing row with the same key."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, day: Column | None = None
    ) -> None:
        super().__init__(spark, root, spec, self._latest, {"revision": "bigint"}, day)

    def _write(self, df: DataFrame, version: int) -> tuple[Part, list[str]]:
        return super()._write(df.withColumn("revision", F.lit(version)), version)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._stored_columns if name not in self.spec.key
        ]
        return df.groupBy(*self.spec.key).agg(
            *(F.max_by(name, "revision").alias(name) for name in value_columns)
        )


def store(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    table = Table(df.sparkSession, root, TableSpec(name, dict(df.dtypes)))
    table.replace(df)
    return table.read()


def _select_parts_to_compact(snapshot: Commit) -> PartsByDay:
    """Select the parts to compact after an append, so no batch rewrites the table's history.

    The newest parts with similar append counts are compacted, up to :data:`MAX_APPENDS_PER_PART`.
    An idle partition is fully compacted, unless that would rewrite it for only a few late appends.
    """
    parts_to_compact = {}
    for day, parts in snapshot.parts.items():
        recent_parts = parts[-PARTS_PER_COMPACTION:]
        is_idle = snapshot.version - parts[-1].version >= QUIET_WRITES
        if (
            is_idle
            and PARTS_PER_COMPACTION * _count_appends(parts[1:]) >= parts[0].appends
        ):
            parts_to_compact[day] = parts
        elif (
            len(recent_parts) == PARTS_PER_COMPACTION
            and recent_parts[0].appends
            < PARTS_PER_COMPACTION * recent_parts[-1].appends
            and _count_appends(recent_parts) <= MAX_APPENDS_PER_PART
        ):
            parts_to_compact[day] = recent_parts
    return parts_to_compact


def _count_appends(parts: Iterable[Part]) -> int:
    return sum(part.appends for part in parts)


def _generate_token() -> str:
    return uuid.uuid4().hex[:12]
