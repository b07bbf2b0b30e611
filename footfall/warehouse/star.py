"""The star schema: five dimensions, the view count fact table, and quarantine tables."""

import logging
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.keys import hour_key_to_date
from footfall.operators import dimensions
from footfall.operators.constraints import ACCEPTED, INVALID, REJECTED, classify_events
from footfall.operators.decode import decode
from footfall.operators.enrich import (
    CATALOGS,
    EXPENSIVE_CATALOGS,
    DEFAULT_CATALOG,
    with_dimension_keys,
)
from footfall.operators.facts import (
    CORRECTED,
    INHERITED,
    count_views,
    merge_by_grain,
    with_origin_flags,
)
from footfall.operators.offsets import Positions
from footfall.schema import LOAD_FIELDS, PARTITION_COLUMNS, POSITION_FIELDS, TableSpec
from footfall.session import cached, run_concurrently, create_small_dataframe
from footfall.sizing import fits_broadcast
from footfall.sources.bookmarks import Bookmark
from footfall.sources.tables import CommitMetadata, Table
from footfall.sources.workspace import materialize

COUNTRY_PROBLEMS = TableSpec(
    "country_problems",
    {"line_no": "bigint", "line_text": "string", "reasons": "array<string>"},
    key=("line_no",),
)
PRODUCT_PROBLEMS = TableSpec(
    "product_problems",
    {
        "file_no": "bigint",
        "entry_no": "int",
        "entry_key": "string",
        "entry_value": "string",
        "reasons": "array<string>",
    },
    key=("file_no", "entry_no"),
)
REFUSED_DOCUMENTS = TableSpec(
    "refused_documents",
    {
        **{name: schema.EVENT_FIELDS[name] for name in ("_id", *LOAD_FIELDS)},
        "outcome": "string",
        "reasons": "array<string>",
    },
    key=("_id",),
)

log = logging.getLogger(__name__)


class FactTable(Table):
    """Hourly view counts, partitioned by day. Counts from different loads are summed by grain."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        flags = dict.fromkeys([INHERITED, CORRECTED], "boolean")
        day = hour_key_to_date(F.col("date_id"))
        super().__init__(spark, root, schema.FACT_VIEW, merge_by_grain, flags, day)

    def inherit(self, facts: DataFrame) -> None:
        """Seed the table from an existing warehouse, skipping validation and preserving ids."""
        self.replace(merge_by_grain(with_origin_flags(facts, inherited=True)))

    def rebuild(self, views: DataFrame) -> None:
        """Overwrite the table with the given counts, one row per grain."""
        self.replace(with_origin_flags(views))

    def add(
        self, views: DataFrame, label: str, metadata: CommitMetadata | None = None
    ) -> bool:
        """Append counts, one row per grain, unless this label has already been committed."""
        return self.append(with_origin_flags(views), label, metadata)

    def correct(
        self, deltas: DataFrame, label: str, metadata: CommitMetadata | None = None
    ) -> bool:
        """Like :meth:`add`, but counts may be negative, and grains that reach zero are dropped."""
        return self.append(with_origin_flags(deltas, corrected=True), label, metadata)


class Warehouse:
    """The warehouse tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        make_table = partial(Table, spark, root)
        self.dim_date = make_table(schema.DIM_DATE)
        self.dim_territory = make_table(schema.DIM_TERRITORY)
        self.dim_product = make_table(schema.DIM_PRODUCT)
        self.dim_browser = make_table(schema.DIM_BROWSER)
        self.dim_os = make_table(schema.DIM_OS)
        self.fact_view = FactTable(spark, root)
        self.invalid_table = make_table(schema.INVALID_TABLE)
        self.rejected_table = make_table(schema.REJECTED_TABLE)
        self.country_problems = make_table(COUNTRY_PROBLEMS)
        self.product_problems = make_table(PRODUCT_PROBLEMS)
        self.refused_documents = make_table(REFUSED_DOCUMENTS)

    @property
    def static_tables(self) -> list[Table]:
        """The dimensions that :meth:`set_up` populates."""
        return [self.dim_date, self.dim_territory, self.dim_product]

    @property
    def loaded_tables(self) -> list[Table]:
        """The tables that :meth:`load` writes to."""
        return [
            self.dim_browser,
            self.dim_os,
            self.fact_view,
            self.invalid_table,
            self.rejected_table,
        ]

    @property
    def progress_folder(self) -> str:
        """The streaming checkpoint directory, which changes after every reset."""
        return f"{self.root}/progress-{self.invalid_table.state().generation}"

    @property
    def ledger_folder(self) -> str:
        """The retry and correction ledger directory, which changes when facts are overwritten."""
        return f"{self.root}/ledgers-{self.fact_view.state().generation}"

    @property
    def catalog(self) -> str:
        """The user agent catalog that loads use to classify browsers and operating systems."""
        return self.fact_view.state().notes.get("catalog", DEFAULT_CATALOG)

    def choose_catalog(self, catalog: str | None) -> None:
        """Set the :attr:`catalog` of a warehouse without facts; None keeps the current one."""
        if catalog in (None, self.catalog):
            return
        if catalog not in CATALOGS:
            raise ValueError(
                f"The catalogues are {', '.join(CATALOGS)}, not {catalog!r}."
            )
        if not self.fact_view.read().isEmpty():
            raise ValueError(
                "The facts are keyed by another catalogue; restate them instead."
            )
        self.fact_view.annotate({"catalog": catalog})

    def positions(self) -> Positions:
        """Return the offsets before which every record is loaded or quarantined, by any loader."""
        fact_offsets = Bookmark(self.fact_view).reached
        invalid_offsets = Bookmark(self.invalid_table).reached
        return {
            key: min(fact_offsets[key], invalid_offsets[key])
            for key in fact_offsets.keys() & invalid_offsets.keys()
        }

    def has_positions(self) -> bool:
        """Return whether offsets have been stored by a topic load or from a consumer group."""
        return Bookmark(self.fact_view).exists

    def start_from(self, offsets: Positions) -> None:
        """Initialize bookmarks from a consumer group's offsets, unless they already exist."""
        for table in (self.invalid_table, self.rejected_table, self.fact_view):
            Bookmark(table).start_from(offsets)

    def read_star(self) -> dict[str, DataFrame]:
        """Return the fact table and its five dimensions, keyed by table name."""
        # Read facts first, so a concurrent load cannot cause orphan foreign keys in the result.
        tables = [self.fact_view, *self.static_tables, self.dim_browser, self.dim_os]
        return {table.spec.name: table.read() for table in tables}

    def create_views(self) -> None:
        """Register current snapshots of the tables as Spark SQL temporary views.

        ``daily_views`` is the fact table with a ``day`` column for partition pruning.
        """
        quarantine_dfs = {
            t.spec.name: t.read() for t in (self.invalid_table, self.rejected_table)
        }
        daily_dfs = {"daily_views": self.fact_view.read_days()}
        for name, df in {**daily_dfs, **self.read_star(), **quarantine_dfs}.items():
            df.createOrReplaceTempView(name)

    def set_up(
        self, country_lines: DataFrame, product_files: DataFrame, reset: bool = False
    ) -> None:
        """Create missing tables and load static dimensions. Rows are deleted only on ``reset``."""
        if reset:
            tables = [*self.static_tables, *self.loaded_tables, self.refused_documents]
            run_concurrently(self.spark, *(table.clear for table in tables))
        run_concurrently(
            self.spark,
            partial(self.load_static_tables, country_lines, product_files),
            *(table.clear for table in self.loaded_tables if not table.exists()),
        )

    def load_static_tables(
        self, country_lines: DataFrame, product_files: DataFrame
    ) -> None:
        """Load the territory, product and date dimensions."""
        run_concurrently(
            self.spark,
            partial(self.load_territories, country_lines),
            partial(self.load_products, product_files),
            self.load_calendar,
        )

    def load_calendar(self) -> None:
        """Upsert the hours of the standard calendar into the date dimension."""
        _upsert_dimension(self.dim_date, dimensions.build_date_dimension(self.spark))

    def extend_calendar(self, events: DataFrame) -> DataFrame:
        """Insert and return the hours outside the standard calendar that valid events reference."""
        standard_calendar = dimensions.build_date_dimension(self.spark)
        missing_hours = materialize(
            dimensions.find_missing_hours(events, standard_calendar)
        )
        self.dim_date.insert_absent(missing_hours)
        return missing_hours

    def load_territories(self, country_lines: DataFrame) -> None:
        """Upsert territories from a country file and record lines with data quality issues."""
        run_concurrently(
            self.spark,
            lambda: _upsert_dimension(
                self.dim_territory, dimensions.build_territory_dimension(country_lines)
            ),
            lambda: self.country_problems.replace(
                dimensions.country_problems(country_lines)
            ),
        )

    def load_products(self, product_files: DataFrame) -> None:
        """Upsert products from the dictionary files and quarantine invalid entries."""
        run_concurrently(
            self.spark,
            lambda: _upsert_dimension(
                self.dim_product, dimensions.build_product_dimension(product_files)
            ),
            lambda: self.product_problems.replace(
                dimensions.product_problems(product_files)
            ),
        )

    def inherit(
        self, facts: DataFrame, browsers: DataFrame, operating_systems: DataFrame
    ) -> None:
        """Import the facts and the browser and OS dimensions from an existing warehouse."""
        run_concurrently(
            self.spark,
            partial(self.fact_view.inherit, facts),
            partial(self.dim_browser.replace, browsers),
            partial(self.dim_os.replace, operating_systems),
        )

    def load(
        self,
        records: DataFrame,
        label: str,
        stream: str | None = None,
        end_offsets: Positions | None = None,
    ) -> None:
        """Load or quarantine each unprocessed record in a batch.

        ``stream`` names the source stream, if any. Offsets advance past the batch's records, or to
        ``end_offsets``. Facts are written last, so they never reference a missing dimension
        member, and their label marks the whole load as complete.
        """
        if self.fact_view.has(label):
            return
        events = decode(records, LOAD_FIELDS).select(
            *POSITION_FIELDS, "payload", *LOAD_FIELDS
        )
        with (
            (
                nullcontext()
                if self._screens_in_one_pass()
                else cached(events, packed=True)
            ),
            cached(self._screen(events, *POSITION_FIELDS, "payload")) as batch,
        ):
            self._store(
                batch,
                label,
                [self.rejected_table, self.invalid_table],
                stream,
                end_offsets,
            )

    def load_valid(self, events: DataFrame) -> None:
        """Load only a topic's valid events, leaving its invalid records for a later load."""
        unread = Bookmark(self.fact_view).unread(events)
        if not unread.isEmpty():
            classified = self._screen(unread, *POSITION_FIELDS, "payload")
            self._store(
                classified, f"restore-{uuid.uuid4().hex}", [self.rejected_table]
            )

    def count_recovered(self, events: DataFrame, label: str) -> None:
        """Load previously rejected events that now pass validation, once per label."""
        if not self.fact_view.has(label):
            classified = self._screen(events)
            run_concurrently(self.spark, *self._member_writes(classified))
            self.fact_view.add(count_views(classified), label)

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the facts and the browser and OS dimensions from a full event collection.

        Rejects from earlier loads are cleared, so that a retry cannot double-count them.
        """
        if self.rejected_table.state().label:
            self.rejected_table.replace(self.rejected_table.read().limit(0))
        classified = materialize(self._screen(events, "_id"), by="outcome")
        run_concurrently(
            self.spark,
            partial(
                self.refused_documents.replace,
                classified.filter(F.col("outcome") != ACCEPTED),
            ),
            *self._member_writes(classified, Table.replace),
        )
        self.fact_view.rebuild(count_views(classified))

    def _screen(self, events: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Classify events, add dimension keys, and null out large columns in accepted events."""
        events = events.select(*passthrough_cols, *LOAD_FIELDS)
        classified = classify_events(
            events, self.dim_product.read(), self.dim_date.read()
        )
        classified = _nullify_quarantine_columns(classified, "payload")
        enriched = with_dimension_keys(
            classified, self.dim_territory.read(), self.catalog
        )
        return _nullify_quarantine_columns(enriched, "user_agent", "ip")

    def _screens_in_one_pass(self) -> bool:
        """Return False if :meth:`_screen` needs an extra scan for distinct products or agents."""
        products = self.dim_product.read().select("product_id")
        return self.catalog not in EXPENSIVE_CATALOGS and fits_broadcast(products)

    def _store(
        self,
        batch: DataFrame,
        label: str,
        quarantine_tables: list[Table],
        stream: str | None = None,
        end_offsets: Positions | None = None,
    ) -> None:
        end_offsets = {
            **_log_batch_and_get_positions(batch, label),
            **(end_offsets or {}),
        }
        fact_bookmark = Bookmark(self.fact_view, stream)
        reject_bookmark = Bookmark(self.rejected_table, stream)
        is_retry = (
            reject_bookmark.reached != fact_bookmark.reached
            or self.rejected_table.has(label)
        )
        outcomes = {self.invalid_table: INVALID, self.rejected_table: REJECTED}

        def write_quarantine(table: Table) -> None:
            quarantined = batch.filter(F.col("outcome") == outcomes[table])
            Bookmark(table, stream).append(quarantined, label, end_offsets)

        writes = [partial(write_quarantine, table) for table in quarantine_tables]
        run_concurrently(self.spark, *writes, *self._member_writes(batch))
        new_events = fact_bookmark.unread(batch)
        if is_retry:
            # Dimensions may have gained members since the first attempt; still exclude its rejects.
            prior_rejects = fact_bookmark.unread(self.rejected_table.read())
            new_events = new_events.drop("payload").join(
                prior_rejects, list(POSITION_FIELDS), "left_anti"
            )
        self.fact_view.add(
            count_views(new_events), label, fact_bookmark.moved_to(end_offsets)
        )

    def _member_writes(
        self,
        classified: DataFrame,
        write: Callable[[Table, DataFrame], None] = Table.insert_absent,
    ) -> list[partial]:
        """Return callables that write the browser and OS dimension members of valid events."""
        valid_events = classified.filter(F.col("outcome") != INVALID)
        tables = (self.dim_browser, self.dim_os)
        return [
            partial(
                write,
                table,
                dimensions.extract_dimension_members(valid_events, table.spec),
            )
            for table in tables
        ]


def get_table_sizes(tables: list[Table]) -> DataFrame:
    """Read each table and return its ``row_count`` and, if present, its ``total_view`` sum."""
    spark = tables[0].spark

    def get_size(table: Table) -> tuple:
        has_views = "total_view" in table.spec.columns
        views = F.zeroifnull(F.sum("total_view")) if has_views else F.lit(None)
        return table.spec.name, *table.read().agg(F.count("*"), views).first()

    sizes = run_concurrently(spark, *(partial(get_size, table) for table in tables))
    columns = {"table_name": "string", "row_count": "bigint", "total_view": "bigint"}
    return create_small_dataframe(spark, sizes, columns)


def _upsert_dimension(table: Table, members: DataFrame) -> None:
    """Upsert members, retaining those missing from the source because facts may reference them."""
    if table.exists():
        key_cols = list(table.spec.key)
        row_struct = F.struct(*table.spec.columns)
        members = (
            members.select(*key_cols, row_struct.alias("new"))
            .join(
                table.read().select(*key_cols, row_struct.alias("old")),
                key_cols,
                "full",
            )
            .select(F.coalesce("new", "old").alias("member"))
            .select("member.*")
        )
    table.replace(members)


def _log_batch_and_get_positions(classified: DataFrame, label: str) -> Positions:
    """Log a batch's outcome counts and return its end offsets. This also populates its cache."""
    end_offset = (F.max("record_offset") + 1).alias("end")
    counts = [
        F.count_if(F.col("outcome") == n).alias(n)
        for n in (ACCEPTED, INVALID, REJECTED)
    ]
    partition_stats = (
        classified.groupBy(*PARTITION_COLUMNS).agg(end_offset, *counts).collect()
    )
    for outcome in (ACCEPTED, INVALID, REJECTED):
        log.info(
            "Load %s: %d events %s",
            label,
            sum(row[outcome] for row in partition_stats),
            outcome,
        )
    return {(row.topic, row.partition_no): row.end for row in partition_stats}


def _nullify_quarantine_columns(classified: DataFrame, *columns: str) -> DataFrame:
    """Set the given quarantine-only columns, if present, to null for accepted events."""
    is_quarantined = F.col("outcome") != ACCEPTED
    existing_cols = [name for name in columns if name in classified.columns]
    return classified.withColumns(
        {name: F.when(is_quarantined, F.col(name)) for name in existing_cols}
    )
