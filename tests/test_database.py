"""Tests for publishing tables, run against an embedded database."""

import pytest

from footfall.operators.decode import decode
from footfall.plans.loads.jobs import invalid_table_publish
from footfall.schema import TableSpec
from footfall.session import create_small_dataframe
from footfall.sources import database as database_module
from footfall.sources.database import Database
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.inspecting import read_stored_table
from tests.made_up import make_event

COUNTS = TableSpec("counts", {"k": "bigint", "name": "string", "n": "bigint"}, ("k",))


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def rows(spark, database):
    database.create_table(COUNTS)
    return lambda *values: create_small_dataframe(spark, values, COUNTS.columns)


def test_upsert_inserts_and_updates(database, rows):
    database.upsert(rows((1, "a", 1), (2, "b", 1), (3, None, 1)), COUNTS)
    database.upsert(rows((2, None, 5), (3, None, 1), (4, "d", 1)), COUNTS)
    assert_rows_equal(
        database.read(COUNTS), [(1, "a", 1), (2, None, 5), (3, None, 1), (4, "d", 1)]
    )


def test_add_is_idempotent_per_label(database, rows):
    for label in ("first", "first", "second"):
        database.add(rows((1, "a", 2), (len(label), None, 1)), COUNTS, "n", label)
    assert_rows_equal(database.read(COUNTS), [(1, "a", 4), (5, None, 1), (6, None, 1)])


def test_upsert_is_idempotent_on_task_retry(database, rows, monkeypatch):
    original_insert = database._insert

    def insert_twice(*args):
        monkeypatch.setattr(database, "_insert", original_insert)
        original_insert(*args)
        original_insert(*args)

    monkeypatch.setattr(database, "_insert", insert_twice)
    database.upsert(rows((1, "a", 1)), COUNTS)
    assert_rows_equal(database.read(COUNTS), [(1, "a", 1)])


def test_cluster_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(database_module, "is_single_process", lambda _: False)
    with pytest.raises(ValueError, match="database.url"):
        Database.from_settings(spark)


def test_invalid_events_are_published_once_or_quarantined(
    spark, awkward_data, database, folder, settings
):
    settings({"spark.footfall.database.url": database._url})
    published_df = invalid_table_publish(spark, awkward_data, folder)
    assert_matches_reference_sql(published_df, awkward_data, "invalid_table_publish")
    quarantined_df = read_stored_table(spark, folder, "left_out_invalid_table")
    assert quarantined_df.count()
    assert quarantined_df.filter("payload IS NULL OR size(reasons) = 0").isEmpty()
    invalid_df = read_stored_table(spark, folder, "invalid_table")
    assert published_df.count() + quarantined_df.count() == invalid_df.count()
