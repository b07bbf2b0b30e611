"""Test that streaming results are independent of batching, arrival order and crashes."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.offsets import get_committed_positions
from footfall.plans.inputs import Inputs
from footfall.plans.live.jobs import stream_dedup
from footfall.plans.topics.jobs import topic_relay
from footfall.sources.topics import FileTopic, write_segments
from footfall.streaming import aggregates, load, visits
from footfall.streaming.dedup import Deduplication
from footfall.streaming.relay import Relay
from tests import made_up
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_tuples,
    run_reference_sql,
)
from tests.made_up import START_EPOCH_SECONDS, make_event

BATCH_SIZE = 250


@pytest.fixture(scope="module")
def segments(spark, awkward_data, tmp_path_factory):
    """Write the edge-case records to three files, ordered by neither timestamp nor offset."""
    path = str(tmp_path_factory.mktemp("topic") / "segments")
    return write_segments(Inputs(spark, awkward_data).records, path, BATCH_SIZE)


def list_committed_batches(job):
    return sorted(path.name for path in Path(job.checkpoint, "commits").glob("[0-9]"))


def crash_and_resume(make_job, source):
    """Crash after writing the second batch, then resume from the checkpoint with a new job."""
    failing_job = make_job()
    write_batch = failing_job.write_batch

    def write_then_fail(batch_df, batch):
        write_batch(batch_df, batch)
        if batch.number == 1:
            raise RuntimeError("planned crash")

    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="planned crash"):
        failing_job.catch_up(source, BATCH_SIZE)
    assert list_committed_batches(failing_job) == ["0"]
    resumed_job = make_job()
    resumed_job.catch_up(source, BATCH_SIZE)
    assert list_committed_batches(resumed_job) == ["0", "1", "2"]
    return resumed_job


@pytest.mark.parametrize(
    ("name", "job_type"),
    {
        "stream_decode": load.DecodedEventLoad,
        "invalid_table_load": load.InvalidEventLoad,
        "stream_running_counts": aggregates.RunningCounts,
        "stream_trending_products": aggregates.TrendingProducts,
        "stream_device_state": aggregates.DeviceState,
        "stream_reject_alerts": aggregates.RejectAlerts,
        "stream_sessions": visits.LiveSessions,
        "stream_view_to_cart": visits.ViewToCart,
    }.items(),
)
def test_micro_batch_results_match_reference_after_crash(
    spark, awkward_data, segments, folder, name, job_type
):
    job = crash_and_resume(lambda: job_type(spark, folder), segments)
    assert_matches_reference_sql(job.result(), awkward_data, name)


def assert_one_record_per_id(deduplicated_df, data_dir):
    event_ids = {
        row[:3]: row[4]
        for row in to_sorted_tuples(run_reference_sql(data_dir, "decode_events"))
    }
    columns = ["topic", "partition_no", "record_offset", "payload"]
    records = set(
        to_sorted_tuples(run_reference_sql(data_dir, "json_objects").select(columns))
    )
    rows = to_sorted_tuples(deduplicated_df)
    assert sorted(row[0] for row in rows) == sorted(set(event_ids.values()) - {None})
    assert all(row[1:] in records and event_ids[row[1:4]] == row[0] for row in rows)
    return list(event_ids.values()).count(None)


def test_dedup_emits_each_id_once(spark, shop_data):
    assert_one_record_per_id(stream_dedup(spark, shop_data), shop_data)


def test_dedup_recovers_state_after_crash(spark, awkward_data, segments, folder):
    job = crash_and_resume(lambda: Deduplication(spark, folder), segments)
    null_id_count = assert_one_record_per_id(job.result(), awkward_data)
    assert job.without_id.read().count() == null_id_count > 0


def test_relay_sends_no_duplicates_after_crash_or_checkpoint_loss(
    spark, awkward_data, segments, folder
):
    def make_relay():
        relay = Relay(spark, folder, "airflow")
        relay.start_from(
            get_committed_positions(Inputs(spark, awkward_data).commits, "relay")
        )
        return relay

    assert_matches_reference_sql(
        crash_and_resume(make_relay, segments).result(), awkward_data, "topic_relay"
    )
    restarted_relay = make_relay()
    restarted_relay.checkpoint = f"{folder}/new-checkpoint"
    assert_matches_reference_sql(
        restarted_relay.catch_up(segments), awkward_data, "topic_relay"
    )


def test_relay_output_is_independent_of_batch_size(spark, awkward_data, folder):
    assert_matches_reference_sql(
        topic_relay(spark, awkward_data, folder, 300), awkward_data, "topic_relay"
    )


def test_late_event_merges_two_sessions(spark, arrive, folder):
    job = visits.LiveSessions(spark, folder)
    initial_topic = arrive(
        make_event(time_stamp=START_EPOCH_SECONDS),
        make_event(time_stamp=START_EPOCH_SECONDS + 3_600),
    )
    assert job.catch_up(initial_topic).count() == 2
    updated_topic = arrive(
        make_event(time_stamp=START_EPOCH_SECONDS + 1_800),
        make_event(time_stamp=START_EPOCH_SECONDS + 3_601),
    )
    assert_rows_equal(
        job.catch_up(updated_topic),
        [("d", START_EPOCH_SECONDS, START_EPOCH_SECONDS + 3_600, 3, 3)],
    )
    assert_rows_equal(
        job.untimely.read().select("time_stamp"), [(START_EPOCH_SECONDS + 3_601,)]
    )


def test_views_arriving_after_cart_event_are_matched(spark, arrive, folder):
    job = visits.ViewToCart(spark, folder)
    topic_with_cart = arrive(
        make_event(collection="add_to_cart", time_stamp=START_EPOCH_SECONDS + 7)
    )
    assert_rows_equal(
        job.catch_up(topic_with_cart).select("views", "seconds_to_cart"), [(0, None)]
    )
    topic_with_views = arrive(
        *(
            make_event(time_stamp=START_EPOCH_SECONDS + 7 - age)
            for age in (1_801, 1_800, 0, 0, -1)
        )
    )
    assert_rows_equal(
        job.catch_up(topic_with_views).select("views", "seconds_to_cart"), [(3, 1_800)]
    )


def test_alert_is_stored_once_and_cleared_when_hourly_reject_rate_recovers(
    spark, arrive, folder
):
    job = aggregates.RejectAlerts(spark, folder)
    for payloads, expected_count in (
        ([None] * 10, 1),
        ([make_event()] * 9, 1),
        ([make_event()], 0),
    ):
        job.catch_up(arrive(*payloads))
        assert job.alerts.read().count() == expected_count


def test_processing_time_trigger_consumes_new_records(spark, arrive, folder):
    job = aggregates.RunningCounts(spark, folder)
    query = job.start(arrive(make_event()), trigger_seconds=1)
    try:
        query.processAllAvailable()
        arrive(make_event(), make_event())
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("browser_name", "total_view"), [("Chrome", 3)]
    )


def test_starting_job_preserves_session_config(spark, arrive, folder):
    original_conf = spark.conf.getAll
    aggregates.DeviceState(spark, folder).catch_up(arrive(make_event()))
    assert spark.conf.getAll == original_conf


class RecordingOutbox:
    """Fake sink that records each pull's offsets and fails once at index `failing_pull`."""

    def __init__(self, failing_pull=None):
        self.pulls, self.failing_pull = [], failing_pull

    def append(self, df, label):
        if len(self.pulls) == self.failing_pull:
            self.failing_pull = None
            raise RuntimeError("planned crash")
        self.pulls.append(sorted(row.record_offset for row in df.collect()))


def test_relay_splits_large_file_by_batch_size(spark, arrive, folder):
    topic = arrive(*[make_event()] * 25)
    outbox = RecordingOutbox(failing_pull=1)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        Relay(spark, folder, "copy", outbox).catch_up(topic, 10)
    relay = Relay(spark, folder, "copy", outbox)
    relay.catch_up(topic, 7)
    assert outbox.pulls == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    assert relay.positions() == {("behavior", 0): 25}


def test_state_store_uses_configured_partitions_and_excludes_null_ids(
    spark, arrive, folder, settings
):
    settings({"spark.footfall.state.partitions": "3"})
    job = Deduplication(spark, folder)
    query = job.start(
        arrive(make_event(_id="a"), make_event(_id="a"), make_event(), make_event())
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numShufflePartitions, state_metrics.numRowsUpdated) == (3, 1)
    assert (job.result().count(), job.without_id.read().count()) == (1, 2)


def test_session_is_not_split_at_midnight(spark, arrive, folder):
    job = visits.LiveSessions(spark, folder)
    job.catch_up(
        arrive(
            make_event(time_stamp=START_EPOCH_SECONDS - 3_000),
            make_event(time_stamp=START_EPOCH_SECONDS + 600),
        )
    )
    sessions_df = job.catch_up(
        arrive(make_event(time_stamp=START_EPOCH_SECONDS - 1_200))
    )
    assert_rows_equal(
        sessions_df,
        [("d", START_EPOCH_SECONDS - 3_000, START_EPOCH_SECONDS + 600, 3, 3)],
    )


def test_view_to_cart_prunes_earlier_day_partitions(spark, tmp_path, folder):
    job = visits.ViewToCart(spark, folder)
    topic_dir = tmp_path / "topic"
    for batch_id, event_ts in enumerate(
        [START_EPOCH_SECONDS - 5 * 86_400, START_EPOCH_SECONDS]
    ):
        events = [
            make_event(time_stamp=event_ts),
            make_event(time_stamp=event_ts, collection="add_to_cart"),
        ]
        records = [
            made_up.make_record(2 * batch_id + i, event, event_ts)
            for i, event in enumerate(events)
        ]
        made_up.write_table(topic_dir / f"{batch_id}.parquet", "topic_records", records)
        matches_df = job.catch_up(FileTopic(str(topic_dir)))
        for table in (job.views, job.carts):
            for file in Path(table.path).rglob("*.parquet"):
                file.write_text("damaged on purpose, so that reading it fails")
    assert_rows_equal(matches_df.select("views"), [(1,), (1,)])
