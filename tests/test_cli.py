import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from footfall import cli
from footfall.plans.catalog import discover_jobs
from footfall.warehouse.star import Warehouse
from tests import made_up
from tests.comparing import assert_rows_equal
from tests.inspecting import read_stored_table
from tests.made_up import DIMENSION_KEYS, make_event


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands {dir} to a directory of sample input files."""
    events = [
        make_event(),
        make_event(),
        make_event(ip="unknown"),
        make_event(product_id="99"),
    ]
    made_up.write_table(
        tmp_path / "topic" / "0.parquet", "topic_records", made_up.records(events)
    )
    lines = [line["line_text"] for line in made_up.COUNTRY_LINES]
    (tmp_path / "countries.csv").write_text("\n".join(lines))
    (tmp_path / "products.json").write_text(made_up.PRODUCT_FILES[0]["body"])
    (tmp_path / "dump.json").write_text(
        "\n".join(map(json.dumps, made_up.documents(events)))
    )
    return lambda command: cli.main(command.format(dir=tmp_path).split(), spark)


WAREHOUSE_ARGS = "--warehouse {dir}/output --countries {dir}/countries.csv --products {dir}/products.json"


def assert_two_french_views(spark, warehouse_dir):
    facts_df = Warehouse(spark, warehouse_dir).fact_view.read()
    assert_rows_equal(
        facts_df.select("product_id", "territory_id", "total_view"),
        [(7, DIMENSION_KEYS["fr"], 2)],
    )


def test_incremental_load_and_quality_exit_code(spark, run, folder, capsys):
    path_args = "--source {dir}/topic --warehouse {dir}/output"
    with pytest.raises(SystemExit, match="holds no warehouse"):
        run(f"load-new {path_args}")
    run(f"init {WAREHOUSE_ARGS}")
    for message in ("Loaded new records.", "Nothing new."):
        run(f"load-new {path_args}")
        assert message in capsys.readouterr().out
    assert_two_french_views(spark, folder)
    assert run(f"quality {path_args}") == 1
    assert run(f"quality {path_args} --limit rejected=34") == 0


def test_backfill_reads_a_dump(spark, run, folder):
    run(f"backfill --documents {{dir}}/dump.json {WAREHOUSE_ARGS}")
    assert_two_french_views(spark, folder)
    assert_rows_equal(
        Warehouse(spark, folder).refused_documents.read().select("outcome", "reasons"),
        [("invalid", ["ip"]), ("rejected", ["product_unknown"])],
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("export --documents {dir}/dump.json --target {dir}/output", "messages"),
        (
            "relay --source {dir}/topic --target copy --folder {dir}/output --once",
            "relayed",
        ),
        (
            "stream decoded-events --source {dir}/topic --folder {dir}/output --once",
            "decoded_events",
        ),
    ],
)
def test_export_relay_and_stream_write_every_event(spark, run, folder, line, table):
    assert run(line) == 0
    assert read_stored_table(spark, folder, table).count() == 4


def test_jobs_are_listed_and_accept_parameters(spark, run, shop_data, folder, capsys):
    assert run("jobs") == 0
    assert "top_products_daily" in capsys.readouterr().out
    run(f"run top_products_daily --data {shop_data} --set top=2 --output {folder}")
    assert_rows_equal(
        spark.read.parquet(folder).select("place").distinct(), [(1,), (2,)]
    )


def test_job_description_includes_parameters(run, capsys):
    assert run("jobs unviewed_products") == 0
    assert "--set days=...  (default: 28)" in capsys.readouterr().out


def test_retry_compact_and_query_after_adding_product(spark, run, tmp_path, capsys):
    run(f"load --source {{dir}}/topic {WAREHOUSE_ARGS} --once")
    (tmp_path / "products.json").write_text('{"99": "Brooch"}')
    run(f"init {WAREHOUSE_ARGS}")
    run("retry --warehouse {dir}/output")
    assert "0 events remain rejected" in capsys.readouterr().out
    run("compact --warehouse {dir}/output")
    query = "SELECT product_name, total_view FROM fact_view JOIN dim_product USING (product_id)"
    path_args = ["--warehouse", f"{tmp_path}/output", "--output", f"{tmp_path}/result"]
    assert cli.main(["sql", query, *path_args], spark) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), [("Brooch", 1), ("Ring", 2)]
    )


def test_archive_restore_does_not_double_count_facts(spark, run, folder):
    path_args = "--warehouse {dir}/output --archive {dir}/archive"
    run(f"init {WAREHOUSE_ARGS}")
    run(f"archive --source {{dir}}/topic {path_args}")
    load_command = f"load --source {{dir}}/topic {WAREHOUSE_ARGS} --once"
    for command in (
        f"restore {path_args}",
        f"restore {path_args}",
        load_command,
        f"restate {path_args}",
    ):
        run(command)
        assert_two_french_views(spark, folder)


def test_restore_after_backfill_is_rejected(run):
    run(f"backfill --documents {{dir}}/dump.json {WAREHOUSE_ARGS}")
    with pytest.raises(SystemExit, match="count twice"):
        run("restore --warehouse {dir}/output --archive {dir}/archive")


def test_export_preserves_all_lines_and_fields(spark, run, tmp_path, folder):
    # The second line is intentionally truncated.
    valid_line = (
        '{"_id": {"$oid": "5e"}, "time_stamp": {"$numberLong": "12"}, "extra": [1.50]}'
    )
    (tmp_path / "dump.json").write_text(f'{valid_line}\n{{"_id": "cut\n')
    run("export --documents {dir}/dump.json --target {dir}/output")
    expected_payload = b'{"_id": "5e", "time_stamp": 12, "extra": [1.50]}'
    assert_rows_equal(
        read_stored_table(spark, folder, "messages"), [(None, expected_payload)]
    )
    assert_rows_equal(
        read_stored_table(spark, folder, "broken_lines"), [(b'{"_id": "cut',)]
    )


def test_failed_check_sets_exit_code_for_job_and_scheduled_run(run, shop_with, capsys):
    assert run(f"run quality_gate --data {shop_with(make_event())}") == 0
    assert run(f"run quality_gate --data {shop_with(None)}") == 1
    run(f"init {WAREHOUSE_ARGS}")
    path_args = "--local {dir}/local --warehouse {dir}/output --archive {dir}/archive"
    assert run(f"schedule --source {{dir}}/topic {path_args}") == 1
    assert "Failed checks: 2020-12-07/rejected" in capsys.readouterr().out


def test_failed_load_consumer_lag_and_stalled_ingestion_alert_once(
    spark, run, tmp_path
):
    run(f"init {WAREHOUSE_ARGS}")
    with pytest.raises(AnalysisException):
        run("load-new --source {dir}/missing --warehouse {dir}/output")
    alerts_command = (
        "alerts --source {dir}/topic --warehouse {dir}/output --max-pending 3"
    )
    assert run(alerts_command + " --output {dir}/alerts") == 1
    alert_types = sorted(
        row.alert for row in spark.read.parquet(f"{tmp_path}/alerts").collect()
    )
    assert alert_types == [
        "consumer_behind",
        "ingestion_stalled",
        "job_failed",
        "quality_failed",
    ]
    assert run(alerts_command) == 0


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
