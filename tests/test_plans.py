"""Test the physical plan properties that determine how jobs perform at scale."""

import pytest

from footfall.plans.catalog import discover_jobs
from tests.inspecting import get_query_plan, get_shuffled_columns

JOBS = discover_jobs()
REPORTS = [name for name, job in JOBS.items() if ".reports." in job.__module__]


@pytest.fixture
def plan(spark, shop_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda name: get_query_plan(JOBS[name](spark, shop_data))


@pytest.mark.parametrize(
    "name",
    ["validate_events", "enrich_events", "approx_ingest_delay", "payload_schema_drift"],
)
def test_payload_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["decode_events", "validate_events", "event_options"])
def test_row_wise_jobs_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["consumer_lag", "offset_gaps"])
def test_offset_jobs_do_not_read_payloads(plan, name):
    assert "payload" not in plan(name)


def test_bounded_pull_pushes_down_offset_filters(plan):
    assert "GreaterThanOrEqual(record_offset" in plan("bounded_pull")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name", ["fact_view_preview", "fact_orphans", "consumer_lag", *REPORTS]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(plan, name):
    plan_text = plan(name)
    assert not any(
        operator in plan_text
        for operator in ("Broadcast", "CartesianProduct", "Python")
    )


def test_top_products_applies_partial_limit_before_shuffle(plan):
    assert ", 10, Partial" in plan("top_products_daily")


def test_consumer_lag_joins_positions_without_shuffling_records(
    spark, large_shop_data, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "5000"})
    assert "record_offset" not in get_shuffled_columns(
        JOBS["consumer_lag"](spark, large_shop_data)
    )
