"""Tests that warehouse loads are idempotent and recover from failures without data loss."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.operators.constraints import classify_events
from footfall.operators.decode import decode
from footfall.plans.catalog import discover_jobs
from footfall.plans.inputs import Inputs
from footfall.plans.loads import jobs
from footfall.plans.topics.jobs import document_export
from footfall.schema import FACT_VIEW, POSITION_FIELDS
from footfall.streaming.load import InterruptedLoad, WarehouseLoad
from footfall.warehouse.handover import IdempotentFactWriter
from footfall.warehouse.recovery import RejectedEventReprocessor
from footfall.warehouse.star import Warehouse
from tests import made_up
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_tuples,
)
from tests.inspecting import EvaluationCounter, list_files, get_shuffled_columns
from tests.made_up import COUNTRY_LINES, START_EPOCH_SECONDS, make_event

JOBS = discover_jobs()


def test_warehouse_init_clears_loaded_tables_only_on_reset(spark, shop_with, folder):
    data_dir = shop_with(make_event(), None)
    jobs.warehouse_stream_load(spark, data_dir, folder)
    static_counts = {"dim_date": 8784, "dim_territory": 2, "dim_product": 2}
    loaded_tables = ["dim_browser", "dim_os", "fact_view", "invalid_table"]
    for reset, expected_count in ((False, 1), (True, 0)):
        row_counts = dict(jobs.warehouse_init(spark, data_dir, folder, reset).collect())
        assert row_counts == static_counts | dict.fromkeys(
            loaded_tables, expected_count
        )
    assert jobs.warehouse_stream_load(spark, data_dir, folder).count() == 1


def test_backfill_matches_stream_load_of_export(spark, awkward_data, data_of):
    payloads = [row.payload for row in document_export(spark, awkward_data).collect()]
    export_dir = data_of(
        **made_up.make_edge_case_tables() | {"topic_records": made_up.records(payloads)}
    )
    streamed_rows = to_sorted_tuples(jobs.warehouse_stream_load(spark, export_dir))
    assert streamed_rows
    assert_rows_equal(jobs.warehouse_backfill(spark, awkward_data), streamed_rows)


def test_calendar_extension_allows_loading_out_of_range_events(
    spark, shop_with, folder
):
    data_dir = shop_with(make_event(local_time="2021-03-01 00:30:00"))
    for _ in range(2):
        assert JOBS["calendar_extension"](spark, data_dir, folder).count() == 1
    facts_df = jobs.warehouse_stream_load(spark, data_dir, folder)
    assert_rows_equal(facts_df.select("date_id", "total_view"), [(1032021, 1)])
    assert Warehouse(spark, folder).dim_date.read().count() == 8785


def test_nothing_is_written_without_new_records(spark, awkward_data, folder):
    jobs.load_on_new_data(spark, awkward_data, folder)
    files_before = list_files(folder)
    rerun_df = jobs.load_on_new_data(spark, awkward_data, folder)
    assert list_files(folder) == files_before
    assert_matches_reference_sql(rerun_df, awkward_data, "load_on_new_data")


def test_records_arriving_after_crash_are_counted_once(
    spark, shop_with, folder, crash_before_writing
):
    def load(num_records):
        return jobs.load_on_new_data(
            spark, shop_with(*[make_event()] * num_records), folder
        )

    load(1)
    crash_before_writing("fact_view", lambda: load(3))
    assert_rows_equal(load(7).select("total_view"), [(7,)])


def test_fact_upsert_handles_partial_and_out_of_order_batches(
    spark, awkward_data, folder, crash_before_writing
):
    inputs = Inputs(spark, awkward_data)
    writer = IdempotentFactWriter(spark, folder)
    writer.facts.inherit(inputs.facts)
    batches_df = inputs.fact_batches
    writer.merge(batches_df.filter("batch_id > 0 AND os_id = 1"))
    rows_before = to_sorted_tuples(writer.facts.read())
    crash_before_writing(
        "fact_view", lambda: writer.merge(batches_df.filter("batch_id >= 0"))
    )
    assert_rows_equal(writer.facts.read(), rows_before)
    writer.merge(batches_df.filter("batch_id <= 1"))
    assert_matches_reference_sql(writer.facts.read(), awkward_data, "fact_upsert")
    assert_matches_reference_sql(
        writer.refused.read(), awkward_data, "fact_batch_rejects"
    )


def test_reprocessing_counts_each_recovered_event_once(
    spark, data_of, folder, crash_before_writing
):
    def make_data_dir(*product_ids):
        files = [
            {"file_no": product_id, "body": f'{{"{product_id}": "Ring"}}'}
            for product_id in product_ids
        ]
        records = made_up.records(
            make_event(product_id=raw_id) for raw_id in ("7", "8", "8", "9", "x")
        )
        return data_of(
            topic_records=records, country_lines=COUNTRY_LINES, product_files=files
        )

    jobs.warehouse_stream_load(spark, make_data_dir(7), folder)
    warehouse = Warehouse(spark, folder)
    warehouse.load_products(Inputs(spark, make_data_dir(8)).product_files)
    crash_before_writing("fact_view", RejectedEventReprocessor(warehouse).run)
    warehouse.load_products(Inputs(spark, make_data_dir(9)).product_files)
    for _ in range(2):
        reprocessor = RejectedEventReprocessor(warehouse)
        reprocessor.run()
        facts_df = warehouse.fact_view.read()
        assert_rows_equal(
            facts_df.select("product_id", "total_view"), [(7, 1), (8, 2), (9, 1)]
        )
        assert_rows_equal(reprocessor.open_rejects().select("product_id"), [("x",)])


def test_reprocessing_after_backfill_leaves_facts_unchanged(
    spark, awkward_data, folder
):
    jobs.rejected_reload(spark, awkward_data, folder)
    backfilled_rows = to_sorted_tuples(
        jobs.warehouse_backfill(spark, awkward_data, folder)
    )
    warehouse = Warehouse(spark, folder)
    RejectedEventReprocessor(warehouse).run()
    assert_rows_equal(warehouse.fact_view.read(), backfilled_rows)


def test_alerts_are_deduplicated_across_runs(spark, shop_with, folder):
    def run_health_alerts(*events):
        alerts_df = jobs.health_alerts(spark, shop_with(*events), folder)
        return alerts_df.select("alert", "subject", "amount")

    invalid_event = make_event(ip="")
    assert_rows_equal(
        run_health_alerts(invalid_event), [("quality_failed", "invalid", 1)]
    )
    assert_rows_equal(
        run_health_alerts(invalid_event, invalid_event, make_event(store_id="")),
        [("quality_failed", "rejected", 1)],
    )


def test_event_is_counted_once_when_product_is_added_between_crash_and_retry(
    spark, shop_with, data_of, folder, crash_before_writing
):
    inputs = Inputs(spark, shop_with(make_event(product_id="9")))
    warehouse = Warehouse(spark, folder)
    warehouse.set_up(inputs.country_lines, inputs.product_files)
    crash_before_writing("fact_view", lambda: warehouse.load(inputs.records, "batch"))
    updated_data_dir = data_of(
        product_files=[{"file_no": 2, "body": '{"8": "Necklace", "9": "Brooch"}'}]
    )
    warehouse.load_products(Inputs(spark, updated_data_dir).product_files)
    assert_rows_equal(
        warehouse.dim_product.read(), [(7, "Ring"), (8, "Necklace"), (9, "Brooch")]
    )
    warehouse.load(inputs.records, "batch")
    RejectedEventReprocessor(warehouse).run()
    assert_rows_equal(
        warehouse.fact_view.read().select("product_id", "total_view"), [(9, 1)]
    )


def get_warehouse_counts(warehouse):
    """Return the total views, invalid event count and rejected event count."""
    total_views = sum(row.total_view for row in warehouse.fact_view.read().collect())
    return (
        total_views,
        warehouse.invalid_table.read().count(),
        warehouse.rejected_table.read().count(),
    )


def test_archive_retains_events_expired_from_topic(spark, shop_with, folder):
    jobs.event_archive(spark, shop_with(*[make_event()] * 5), folder)
    summary_df = jobs.event_archive(
        spark, shop_with(*[make_event()] * 2, first_offset=4), folder
    )
    assert_rows_equal(
        summary_df.select("event_date", "events"), [(date(2020, 12, 7), 6)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_large_dimension_join_does_not_shuffle_payloads(spark, warehouse, topic_with):
    events_df = decode(
        topic_with(make_event(), make_event(product_id="404"), None).read(spark)
    )
    classified_df = classify_events(
        events_df, warehouse.dim_product.read(), warehouse.dim_date.read()
    )
    assert get_shuffled_columns(classified_df) == set()
    assert_rows_equal(
        classified_df.select("outcome"), [("accepted",), ("rejected",), ("invalid",)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_load_with_large_dimension_reads_each_payload_once(
    spark, warehouse, topic_with
):
    read_counter = EvaluationCounter(spark, "binary")
    records_df = topic_with(
        make_event(), make_event(product_id="404"), make_event(ip="")
    ).read(spark)
    warehouse.load(
        records_df.withColumn("payload", read_counter(F.col("payload"))), "first"
    )
    assert read_counter.passed.value == 3
    tables = [warehouse.fact_view, warehouse.rejected_table, warehouse.invalid_table]
    assert [table.read().count() for table in tables] == [1, 1, 1]


def test_interrupted_load_raises_if_injected_failure_is_not_reached(
    warehouse, topic_with
):
    with pytest.raises(RuntimeError, match="before its planned stop"):
        InterruptedLoad(warehouse, written_batches=2).run_until_failure(
            topic_with(make_event()), 10
        )


def test_rejected_events_keep_their_payloads(spark, awkward_data, folder):
    jobs.warehouse_stream_load(spark, awkward_data, folder)
    stored_df = Warehouse(spark, folder).rejected_table.read()
    rejected_df = stored_df.select(*POSITION_FIELDS, "reasons", "payload")
    expected_df = JOBS["constraint_rejects"](spark, awkward_data)
    expected_df = expected_df.join(
        Inputs(spark, awkward_data).records, list(POSITION_FIELDS)
    )
    assert rejected_df.count()
    assert_rows_equal(
        rejected_df, to_sorted_tuples(expected_df.select(*rejected_df.columns))
    )


def test_warehouse_init_records_country_and_product_validation_errors(
    spark, data_of, folder
):
    lines = [
        "Again,fr,FRA,250,ISO,Europe,West,,150,155,",
        "Short,SH",
        "Codeless,,,1,,,,,,,",
    ]
    countries = [
        *COUNTRY_LINES,
        *(
            {"line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 3)
        ),
    ]
    bodies = [
        '{"7": "Ring"',
        f'{{"x": "Ring", "8": 8, "9": "{"n" * 101}", "10": "Fine"}}',
    ]
    files = [{"file_no": file_no, "body": body} for file_no, body in enumerate(bodies)]
    jobs.warehouse_init(
        spark, data_of(country_lines=countries, product_files=files), folder
    )
    warehouse = Warehouse(spark, folder)
    assert_rows_equal(
        warehouse.country_problems.read(),
        zip(
            (3, 4, 5),
            lines,
            (["code_repeated"], ["malformed"], ["code_missing"]),
            strict=True,
        ),
    )
    assert_rows_equal(
        warehouse.product_problems.read(),
        [
            (0, None, None, bodies[0], ["file_unreadable"]),
            (1, 0, "x", "Ring", ["id_not_number"]),
            (1, 1, "8", "8", ["name_not_text"]),
            (1, 2, "9", "n" * 101, ["name_long"]),
        ],
    )


def test_consumer_lag_alert_is_not_repeated_until_consumer_catches_up(
    spark, data_of, folder
):
    def run_lag_alerts(next_offset):
        committed_at = datetime.fromtimestamp(START_EPOCH_SECONDS, UTC)
        commit = dict(
            commit_id=1, group_name="loader", topic="behavior", partition_no=0
        )
        data_dir = data_of(
            topic_records=[
                made_up.make_record(offset, make_event(), START_EPOCH_SECONDS + offset)
                for offset in range(10)
            ],
            group_commits=[
                commit | {"next_offset": next_offset, "committed_at": committed_at}
            ],
        )
        alerts_df = jobs.health_alerts(spark, data_dir, folder, max_pending=3)
        return [
            row.amount
            for row in alerts_df.filter("alert = 'consumer_behind'").collect()
        ]

    assert [run_lag_alerts(next_offset) for next_offset in (1, 2, 10, 5)] == [
        [9],
        [],
        [],
        [5],
    ]


def test_stalled_topic_raises_one_alert(spark, shop_with, folder):
    def run_health_alerts(elapsed_hours):
        as_of = datetime.fromtimestamp(START_EPOCH_SECONDS + 3_600 * elapsed_hours, UTC)
        return jobs.health_alerts(
            spark, shop_with(make_event()), folder, as_of=as_of
        ).drop("since")

    assert_rows_equal(run_health_alerts(5), [("ingestion_stalled", "behavior/0", 4)])
    assert_rows_equal(run_health_alerts(9), [])
