import json
from collections import Counter
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.schema import TableSpec
from footfall.session import create_small_dataframe
from footfall.sources import tables, workspace
from footfall.sources.tables import Table, UpsertTable
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan, read_stored_table

COUNTS = TableSpec(
    "counts", {"name": "string", "n": "bigint"}, ("name",), ("n",), {"name": 9}
)


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


def count_parts(table):
    return sum(map(len, table.state().parts.values()))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, COUNTS.columns)


def test_a_label_is_appended_once(spark, folder, rows):
    table = Table(spark, folder, COUNTS)
    assert not table.exists()
    assert table.append(rows(("a", 1)), "first")
    assert not Table(spark, folder, COUNTS).append(rows(("a", 1)), "first")
    assert table.append(rows(("a", 2)), "second")
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])
    assert_rows_equal(table.read_append("second"), [("a", 2)])


@pytest.mark.parametrize("label", ["a b", "a/b", ""])
def test_unusable_labels_are_refused(spark, folder, rows, label):
    with pytest.raises(ValueError, match="label"):
        Table(spark, folder, COUNTS).append(rows(), label)


def test_a_failed_write_changes_nothing_and_can_be_repeated(spark, folder, rows):
    table = Table(spark, folder, COUNTS)
    table.append(rows(("a", 1)), "first")
    failing = spark.range(0, 8, numPartitions=8).select(
        F.when(F.col("id") < 7, "b").otherwise(F.raise_error("stopped")).alias("name"),
        F.col("id").alias("n"),
    )
    for write in (table.replace, lambda broken: table.append(broken, "second")):
        with pytest.raises(Exception, match="stopped"):
            write(failing)
        assert_rows_equal(table.read(), [("a", 1)])
    assert table.append(rows(("b", 2)), "second")
    assert table.has("first") and table.has("second")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_a_claimed_label_counts_only_once_it_is_committed(
    spark, folder, rows, monkeypatch
):
    table = Table(spark, folder, COUNTS)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(workspace.Folder, "publish_text", None)
        table.append(rows(("a", 1)), "first")
    assert table.append(rows(("b", 1)), "second")
    assert table.append(rows(("a", 1)), "first", {"note": 1})
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])
    assert Table(spark, folder, COUNTS).state().notes == {"note": 1}


def test_replacing_forgets_labels_but_not_earlier_readers(spark, folder, rows):
    table = Table(spark, folder, COUNTS)
    table.append(rows(("a", 1)), "first")
    earlier = table.read()
    table.clear()
    assert table.exists()
    assert_rows_equal(table.read(), [])
    assert_rows_equal(earlier, [("a", 1)])
    assert table.append(rows(("a", 5)), "first")


def test_compaction_keeps_sums_and_labels(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_COMPACTION", 3)
    table = Table(spark, folder, COUNTS, add_up)
    for number in range(13):
        table.append(rows(("a", 1), (f"b{number % 2}", number)), f"batch-{number}")
        assert count_parts(table) <= 5
    expected = [("a", 13), ("b0", 42), ("b1", 36)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert count_parts(table) == 1
    assert not table.append(rows(("a", 1)), "batch-0")
    assert_rows_equal(table.read(), expected)


def test_an_append_never_rewrites_large_parts(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_COMPACTION", 2)
    monkeypatch.setattr(tables, "MAX_APPENDS_PER_PART", 4)
    table = Table(spark, folder, COUNTS)
    for label in "abcdefghijk":
        table.append(rows((label, 1)), label)
    (parts,) = table.state().parts.values()
    assert [part.appends for part in parts] == [4, 4, 2, 1]


def test_an_append_costs_the_same_after_any_number_of_batches(
    spark, tmp_path, rows, monkeypatch
):
    def file_system_calls(history):
        table = Table(spark, str(tmp_path / str(history)), COUNTS)
        table.append(rows(("a", 1)), "first")
        first = table.state()
        for version in range(2, history + 1):
            path = Path(
                table.path, "_commits", str(version // 1_000), f"_{version}.json"
            )
            path.parent.mkdir(exist_ok=True)
            path.write_text(
                json.dumps(asdict(replace(first, version=version, added=None)))
            )
        assert table.state().version == history
        calls = Counter()
        with monkeypatch.context() as patch:
            for name in ("names", "contains", "read_text", "write_text"):
                real = getattr(workspace.Folder, name)
                patch.setattr(
                    workspace.Folder,
                    name,
                    lambda *a, f=real: calls.update([f.__name__]) or f(*a),
                )
            assert table.append(rows(("b", 1)), "next")
            assert not table.append(rows(("a", 1)), "first")
        return calls

    few = file_system_calls(10)
    assert few == file_system_calls(30_000)
    assert not few["names"]


def test_only_touched_days_are_merged_and_quiet_days_settle(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(tables, "QUIET_WRITES", 2)
    table = Table(spark, folder, COUNTS, add_up, day=F.col("name").try_cast("date"))
    monday = date(2020, 12, 7)
    tuesday = date(2020, 12, 8)
    table.append(rows((str(monday), 1), (str(tuesday), 1), ("undated", 1)), "first")
    table.append(rows((str(tuesday), 2)), "second")

    settled = table.read_days(monday, monday)
    assert "Exchange" not in get_query_plan(settled)
    assert "PartitionFilters: [isnotnull(day" in get_query_plan(settled)
    assert len(settled.inputFiles()) == 1
    assert "Exchange" in get_query_plan(table.read_days(tuesday, tuesday))

    for label in ("third", "fourth"):
        table.append(rows(("undated", 1)), label)
    assert "Exchange" not in get_query_plan(table.read_days(monday, tuesday))
    assert table.read_days(monday, monday).inputFiles() == settled.inputFiles()
    assert_rows_equal(
        table.read(), [(str(monday), 1), (str(tuesday), 3), ("undated", 3)]
    )


@pytest.mark.parametrize("names", [[], ["only"], ["a,b", "c}", "d e"]])
def test_a_folder_lists_any_names(spark, tmp_path, names):
    parent = tmp_path / "odd, {name}"
    parent.mkdir()
    for name in names:
        (parent / name).mkdir()
    assert sorted(workspace.Folder(spark, str(parent)).names()) == names


def test_upserts_keep_the_latest_row_even_if_it_has_nulls(spark, folder, rows):
    table = UpsertTable(spark, folder, COUNTS)
    table.append(rows(("a", 9), ("b", 1), (None, 1)), "first")
    table.append(rows(("a", 2), (None, None)), "second")
    table.compact()
    table.append(rows(("b", 0)), "third")
    assert_rows_equal(table.read(), [("a", 2), ("b", 0), (None, None)])


def test_constraints_are_stored_with_the_files(spark, folder):
    table = Table(spark, folder, COUNTS)
    table.clear()
    schema = read_stored_table(spark, folder, COUNTS.name).schema
    assert schema["name"].metadata == {"key": True, "max_length": 9}
    assert schema["n"].metadata == {"required": True}


def test_intermediate_results_go_to_the_shared_folder(spark):
    stored = workspace.materialize(spark.range(5))
    shared = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    assert stored.count() == 5
    assert all(str(shared) in path for path in stored.inputFiles())


def test_a_cluster_must_name_its_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.footfall.unset")
    monkeypatch.setattr(workspace, "is_single_process", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        workspace.get_shared_folder(spark)
