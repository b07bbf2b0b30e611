"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json

import pytest

from footfall.operators.decode import decode
from footfall.plans.topics.jobs import document_export, payload_schema_drift
from footfall.schema import EVENT_FIELDS
from footfall.session import create_small_dataframe
from tests import made_up
from tests.comparing import assert_rows_equal, to_sorted_tuples, run_sql


@pytest.fixture
def decoded(spark):
    def decode_payloads(payloads, fields=EVENT_FIELDS):
        rows = [
            (payload.encode() if isinstance(payload, str) else payload,)
            for payload in payloads
        ]
        return decode(
            create_small_dataframe(spark, rows, {"payload": "binary"}), fields
        ).collect()

    return decode_payloads


@pytest.mark.parametrize("fields", [list(EVENT_FIELDS), ["_id"]])
def test_payload_is_malformed_unless_single_valid_json_object(decoded, fields):
    valid = '{"_id": "a"}'
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "12",
            '"text"',
            "[]",
            f"[{valid}]",
            valid[:-1],
            "﻿" + valid,
        ),
        *(
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]}",
            valid + ',"ip":"b"',
            valid + "}",
        ),
        *(
            "{'_id': 'a'}",
            '{"_id": "a",}',
            '{"_id": "a", "x": NaN}',
            '{"_id": "a", "x": 01}',
        ),
        *(
            '{"_id": "a", "ip": "\\q"}',
            '{"_id": "a", "ip": "\t"}',
            b'{"_id": "a", "x": "\xff"}',
        ),
        '{"_id": "a", "time_stamp": [1,}',
        valid + ',{"footfall_end_of_text":""}]} junk',
        *(
            '{"_id": 1.5, 2.5: 1}',
            '{"_id": 01.5}',
            '{"_id": 1.5.5}',
            '{"_id": 1e}',
            '{"_id": -.5}',
        ),
    ]
    for row in decoded(payloads, fields):
        assert row.malformed, row.payload
        assert all(row[name] is None for name in fields), row.payload


def test_string_fields_accept_any_value_as_compact_json(decoded):
    cases = {
        '"a\\n\\u00e9 💍"': "a\né 💍",
        '""': "",
        "null": None,
        "false": "false",
        "12": "12",
        **{
            number: number
            for number in ("-1.5", "12345678.5", "1e999", "1.50", "-0", "9" * 1_100)
        },
        '"x:1.50]"': "x:1.50]",
        '[1E2, {"time_stamp": [0.10]}]': '[1E2,{"time_stamp":[0.10]}]',
        '{"a": [1, "b c"]}': '{"a":[1,"b c"]}',
    }
    rows = decoded(f' {{"ip": {value}, "IP": "other"}}\n' for value in cases)
    assert [row.ip for row in rows] == list(cases.values())


def test_time_stamp_must_be_a_json_integer(decoded):
    invalid_values = [
        '"12"',
        "12.0",
        "1e3",
        "true",
        "[12]",
        '{"a": 1}',
        str(2**63),
        "null",
        '""',
    ]
    invalid_values += ['{"a": 1, "a": 2}', '[{"a": 1, "a": 2}]', "1e999", "9" * 1_100]
    valid_values = [12, -(2**63), 2**63 - 1]
    rows = decoded(
        f'{{"time_stamp": {value}, "ip": "kept"}}'
        for value in invalid_values + valid_values
    )
    assert [row.time_stamp for row in rows] == [None] * len(
        invalid_values
    ) + valid_values
    assert all(row.ip == "kept" and not row.malformed for row in rows)


def test_option_must_be_an_array_of_objects_or_nulls(decoded):
    invalid_values = [
        '""',
        '"[]"',
        '"\\u005b{}]"',
        "{}",
        "3",
        "[1]",
        '[""]',
        "[[]]",
        '[{}, "a", {}]',
    ]
    valid_cases = {
        "[]": [],
        '[null, {"option_id": 1, "option_id": 2.50, "value_id": [true], "x": 0}]': [
            None,
            (None, "2.50", None, "[true]"),
        ],
    }
    rows = decoded(
        f'{{"option": {value}, "ip": "[kept"}}'
        for value in [*invalid_values, *valid_cases]
    )
    assert [row.option for row in rows] == [None] * len(invalid_values) + list(
        valid_cases.values()
    )
    assert all(row.ip == "[kept" and not row.malformed for row in rows)


def test_duplicate_json_keys_use_last_value(spark, decoded, data_of):
    payload = '{"ip": "a", "time_stamp": 1, "_id": "a", "ip": 2, "time_stamp": "b", "_id": null}'
    (row,) = decoded([payload])
    assert (row.ip, row.time_stamp, row._id, row.malformed) == ("2", None, None, False)
    drift_df = payload_schema_drift(
        spark, data_of(topic_records=made_up.records([payload]))
    )
    assert_rows_equal(
        drift_df.select("field", "json_type", "records"),
        [("ip", "number", 1), ("time_stamp", "string", 1), ("_id", "null", 1)],
    )


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_document_export_is_lossless_and_idempotent(spark, request, data, folder):
    data_dir = request.getfixturevalue(data)
    documents = run_sql(data_dir, "SELECT * FROM behavior_docs")
    document_export(spark, data_dir, folder)
    exported = document_export(spark, data_dir, folder).toArrow()
    assert_rows_equal(exported.drop_columns("payload"), to_sorted_tuples(documents))
    for row in exported.to_pylist():
        message = json.loads(row["payload"])
        assert all(
            message.get(name) == row[name] for name in EVENT_FIELDS if name != "option"
        )
