import json
from datetime import date
from unittest.mock import Mock

import pytest

from footfall.functions.clock import epoch_seconds
from footfall.operators.offsets import (
    OffsetRange,
    filter_unread_records,
    filter_by_offset_ranges,
)
from footfall.plans.inputs import Inputs
from footfall.plans.topics.jobs import backlog_batch_plan, bounded_pull
from footfall.schema import RECORD_FIELDS
from footfall.sources import files, topics
from tests import made_up
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.inspecting import get_query_plan


def test_kafka_topic_reads_client_options_from_session_config(spark, settings):
    settings({"spark.footfall.kafka.security.protocol": "SASL_SSL"})
    topic = topics.open_topic(
        spark, "kafka://one.example:9092,two.example:9092/behavior"
    )
    assert topic.read_options(1_000) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "subscribe": "behavior",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.write_options()["topic"] == "behavior"
    assert "SASL_SSL" not in repr(topic)
    with pytest.raises(ValueError, match="SERVERS/NAME"):
        topics.open_topic(spark, "kafka://one.example:9092")


def test_kafka_rows_convert_to_and_from_records(spark, awkward_data):
    records_df = Inputs(spark, awkward_data).records
    kafka_df = records_df.selectExpr(
        "record_key AS key",
        "payload AS value",
        "topic",
        "int(partition_no) AS partition",
        "record_offset AS offset",
        "appended_at AS timestamp",
        "timestamp_type AS timestampType",
    )
    converted_df = topics.from_kafka(kafka_df)
    assert dict(converted_df.dtypes) == RECORD_FIELDS
    assert_rows_equal(converted_df, to_sorted_tuples(records_df))
    assert_rows_equal(
        topics.to_kafka(records_df), to_sorted_tuples(kafka_df.select("key", "value"))
    )


def test_text_readers_assign_line_and_file_numbers(spark, tmp_path):
    (tmp_path / "countries.csv").write_bytes(
        "header\r\nCôte,CI\r\n\r\nLast,LA\r\n".encode()
    )
    assert_rows_equal(
        files.read_country_file(spark, str(tmp_path / "countries.csv")),
        [(1, "header"), (2, "Côte,CI"), (3, ""), (4, "Last,LA")],
    )
    for name in ("b", "a"):
        (tmp_path / f"{name}.json").write_text(f'{{\n"1": "{name}"}}')
    assert_rows_equal(
        files.read_product_files(spark, str(tmp_path / "*.json")),
        [(1, '{\n"1": "a"}'), (2, '{\n"1": "b"}')],
    )


def test_mongo_object_ids_are_read_as_strings(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        '{"_id": {"$oid": "5e"}, "utm_source": false}\n{"_id": "plain", "time_stamp": 3}\n'
    )
    documents_df = files.read_documents(spark, str(tmp_path / "dump.json"))
    assert_rows_equal(
        documents_df.select("_id", "utm_source", "time_stamp"),
        [("5e", "false", None), ("plain", None, 3)],
    )


def test_bounded_pull_reads_to_latest_offset_when_no_record_reaches_end_time(
    spark, data_of
):
    days = [(11, 30), (12, 2), (11, 30), (12, 3), (11, 30), (11, 29)]
    timestamps = [epoch_seconds(date(2020, *day)) for day in days]
    records = [
        made_up.make_record(offset, "{}", ts) for offset, ts in enumerate(timestamps, 1)
    ]
    result_df = bounded_pull(spark, data_of(topic_records=records))
    assert sorted(row.record_offset for row in result_df.collect()) == [2, 3, 4, 5, 6]


def test_offset_filters_are_pushed_down_with_many_partitions(spark, data_of):
    rows = [
        made_up.make_record(offset, "{}", partition_no=p)
        for p in range(200)
        for offset in (1, 5, 9)
    ]
    records_df = Inputs(spark, data_of(topic_records=rows)).records
    in_range_df = filter_by_offset_ranges(
        records_df, [OffsetRange("behavior", p, 3, 7) for p in range(150)]
    )
    assert "GreaterThanOrEqual(record_offset,3)" in get_query_plan(in_range_df)
    assert in_range_df.count() == 150
    assert (
        filter_unread_records(
            records_df, {("behavior", p): 6 for p in range(150)}
        ).count()
        == 300
    )


@pytest.fixture
def fetches(spark, topic_with, monkeypatch):
    """Mock a broker with offsets 3 to 7 in one partition and record the requested ranges."""
    backing_topic = topic_with(*[made_up.make_event()] * 5, first_offset=3)
    requested_ranges = []
    partition = Mock(**{"partition.return_value": 0})
    consumer = Mock()
    consumer.beginningOffsets.return_value = {partition: 3}
    consumer.endOffsets.return_value = {partition: 8}
    consumer.offsetsForTimes.side_effect = [
        {partition: Mock(**{"offset.return_value": 5})},
        {partition: None},
    ]

    def fake_load(_, __, options):
        assert "subscribe" not in options
        assert json.loads(options["assign"]) == {"behavior": [0]}
        bounds = (
            json.loads(options[name]) for name in ("startingOffsets", "endingOffsets")
        )
        requested_ranges.append(tuple(bound["behavior"]["0"] for bound in bounds))
        return backing_topic.read(
            spark, [OffsetRange("behavior", 0, *requested_ranges[-1])]
        )

    monkeypatch.setattr(topics.KafkaTopic, "_consumer", lambda *_: consumer)
    monkeypatch.setattr(topics.KafkaTopic, "_partitions", lambda *_: [partition])
    monkeypatch.setattr(topics.KafkaTopic, "_load", staticmethod(fake_load))
    return requested_ranges


def test_bounded_pull_resolves_kafka_offsets_by_timestamp(spark, empty_data, fetches):
    assert (
        bounded_pull(
            spark, empty_data, source="kafka://one.example:9092/behavior"
        ).count()
        == 3
    )
    assert fetches == [(5, 8)]
