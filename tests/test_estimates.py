"""Compare sketch-based estimates with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.analytics import estimates
from footfall.plans.catalog import build_sql
from footfall.plans.estimates import jobs
from tests.comparing import assert_rows_equal, to_sorted_tuples, run_sql
from tests.made_up import START_EPOCH_SECONDS

VALID_TIMESTAMP_FILTER = "time_stamp BETWEEN 946684800 AND 4102444799"


@pytest.fixture(params=["shop_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_product_visitors_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT product_id, count(*) AS views, count(DISTINCT device_id) FROM behavior_docs
        WHERE collection = 'view_product_detail' AND product_id <> '' AND device_id <> ''
        GROUP BY product_id
    """
    assert_rows_equal(
        jobs.approx_product_visitors(spark, data_dir),
        to_sorted_tuples(run_sql(data_dir, exact_sql)),
    )


def test_rolling_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""
        SELECT DISTINCT store_id, day, count(*) OVER (PARTITION BY store_id, day) AS events,
               count(DISTINCT device_id) OVER (
                   PARTITION BY store_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
        FROM (SELECT *, make_timestamp(time_stamp * 1000000)::DATE AS day FROM behavior_docs
              WHERE store_id <> '' AND device_id <> '' AND {VALID_TIMESTAMP_FILTER})
    """
    assert_rows_equal(
        jobs.approx_rolling_reach(spark, data_dir),
        to_sorted_tuples(run_sql(data_dir, exact_sql)),
    )


def test_high_cardinality_sketches_bound_error_and_size_and_ignore_duplicates(spark):
    row_id = F.col("id")
    views_df = spark.range(600_000).select(
        F.lit("view_product_detail").alias("collection"),
        F.lit("7").alias("product_id"),
        F.lit("1").alias("store_id"),
        F.hex(row_id % 200_000).alias("device_id"),
        (START_EPOCH_SECONDS + row_id).alias("time_stamp"),
    )
    (baseline,) = estimates.product_visitors(views_df).collect()
    (with_duplicates,) = estimates.product_visitors(
        views_df.union(views_df).repartition(3)
    ).collect()
    assert (
        baseline.devices == with_duplicates.devices == pytest.approx(200_000, rel=0.05)
    )
    summaries_df = estimates.daily_reach_summaries(views_df)
    assert summaries_df.agg(F.max(F.length("sketch"))).first()[0] < 66_000
    last_day = estimates.rolling_reach(summaries_df).orderBy(F.desc("day")).first()
    assert last_day.devices_7d == pytest.approx(200_000, rel=0.05)


def assert_heavy_hitters_match(actual_df, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = dict(actual_df.collect())
    assert {
        url for url, count in exact_counts.items() if count >= total * 0.002
    } <= estimated_counts.keys()
    assert all(exact_counts[url] >= total * 0.001 for url in estimated_counts)
    assert all(
        abs(exact_counts[url] - count) <= total * 0.001
        for url, count in estimated_counts.items()
    )


def test_frequent_urls_are_within_error_bounds(spark, data_dir):
    exact_sql = "SELECT current_url, count(*) FROM behavior_docs WHERE current_url <> '' GROUP BY 1"
    actual_df = jobs.approx_frequent_urls(spark, data_dir)
    assert_heavy_hitters_match(
        actual_df, dict(to_sorted_tuples(run_sql(data_dir, exact_sql)))
    )


@pytest.mark.parametrize("partitions", [1, 100])
def test_frequent_urls_are_detected_despite_long_tail(spark, partitions):
    """Page n gets 2n + 1 requests, followed by far more single-request URLs than the sketch has counters."""
    row_id = F.col("id")
    page_id = F.when(row_id < 1_500**2, F.floor(F.sqrt(row_id)) % 700).otherwise(row_id)
    urls_df = spark.range(0, 2_600_000, numPartitions=partitions).select(
        F.concat(F.lit("/é/"), page_id).alias("current_url")
    )
    exact_columns = urls_df.groupBy("current_url").count().toArrow().to_pydict()
    assert_heavy_hitters_match(
        estimates.frequent_urls(urls_df),
        dict(zip(*exact_columns.values(), strict=True)),
    )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT make_timestamp(epoch_us(appended_at))::DATE AS day,
               epoch_us(appended_at) // 1000 - time_stamp * 1000 AS delay
        FROM ({build_sql("decode_events")})
        JOIN topic_records USING (topic, partition_no, record_offset)
        WHERE {VALID_TIMESTAMP_FILTER}
    """
    delays_by_day = defaultdict(list)
    for day, delay in sorted(to_sorted_tuples(run_sql(data_dir, exact_sql))):
        delays_by_day[day].append(delay)
    rows = jobs.approx_ingest_delay(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == list(delays_by_day)
    for row in rows:
        delays = delays_by_day[row.day]
        assert (row.records, row.max_ms) == (len(delays), delays[-1])
        for name, quantile in estimates.DELAY_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(delays)))
            assert (
                row[name]
                in delays[min_rank - 1 : math.ceil((quantile + 0.005) * len(delays))]
            )
