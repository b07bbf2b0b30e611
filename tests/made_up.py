"""Small input tables. All addresses, emails and malformed messages are synthetic test data."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.schema import EVENT_FIELDS, GRAIN_FIELDS, OPTION_FIELDS
from footfall.sources.inputs import INPUT_TABLES

# Monday, 2020-12-07 00:00 UTC.
START_EPOCH_SECONDS = 1_607_299_200

CHROME = "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/83.0 Safari/537.36"
IPHONE = (
    "Mozilla/5.0 (iPhone; CPU iPhone OS 13_4 like Mac OS X) Mobile/15E148 Safari/604.1"
)
DIMENSION_KEYS = {
    "fr": 48604427,
    "Chrome": 1595010772,
    "Mobile Safari": 1347278667,
    "iOS": 2033765168,
    "Other": 1422809917,
}
EVENT_TYPES = ["view_product_detail"] * 4 + [
    "view_home_page",
    "select_product_option",
    "add_to_cart",
    "add_to_cart",
    "checkout",
    "purchase",
]

COUNTRY_HEADER = "name,alpha-2,alpha-3,code,iso,region,sub-region,intermediate,r,s,i"
COUNTRY_LINES = [
    {"line_no": 1, "line_text": COUNTRY_HEADER},
    {
        "line_no": 2,
        "line_text": "France,FR,FRA,250,ISO 3166-2:FR,Europe,West,,150,155,",
    },
]
PRODUCT_FILES = [{"file_no": 1, "body": '{"7": "Ring", "8": "Chain"}'}]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    EVENT_FIELDS["option"]: pa.list_(
        pa.struct(dict.fromkeys(OPTION_FIELDS, pa.string()))
    ),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_TABLES[name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_event(**overrides) -> dict:
    """Build a valid product view event, then apply any field overrides."""
    return {
        "time_stamp": START_EPOCH_SECONDS,
        "ip": "10.0.0.1",
        "user_agent": CHROME,
        "device_id": "d",
        "store_id": "1",
        "local_time": "2020-12-07 01:00:00",
        "current_url": "https://shop.fr/ring",
        "collection": "view_product_detail",
        "product_id": "7",
        **overrides,
    }


def documents(events) -> list[dict]:
    """Convert events to documents with sequential IDs in input order."""
    return [{"_id": f"{index:06d}", **fields} for index, fields in enumerate(events)]


def make_record(
    offset: int,
    payload,
    appended_at: float = START_EPOCH_SECONDS,
    partition_no: int = 0,
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload, ensure_ascii=offset % 2 == 0)
    return {
        "topic": "behavior",
        "partition_no": partition_no,
        "record_offset": offset,
        "appended_at": datetime.fromtimestamp(appended_at, UTC),
        "timestamp_type": 0,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def records(payloads, first_offset: int = 0) -> list[dict]:
    return [
        make_record(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_edge_case_tables(seed: int = 11, size: int = 700) -> dict[str, list[dict]]:
    """Generate all input tables, unsorted, with nulls, ties, duplicates, boundary values and device skew."""
    rng = random.Random(seed)
    events = [_make_edge_case_event(rng) for _ in range(size)]
    behavior_docs = documents(events + rng.choices(events, k=size // 20))
    tables = {
        "behavior_docs": behavior_docs,
        "topic_records": _make_edge_case_records(rng, behavior_docs),
        "group_commits": _make_edge_case_commits(rng),
        "country_lines": _make_edge_case_countries(),
        "product_files": _make_edge_case_products(),
        "stored_facts": [
            _make_edge_case_fact(rng)
            | {"id": "id-" + "0" * 99 * (index == 3) + str(index)}
            for index in range(size // 2)
        ],
        "fact_batches": _make_edge_case_batches(rng, size // 2),
        "stored_browsers": [
            {"browser_id": DIMENSION_KEYS["Chrome"], "browser_name": None},
            {"browser_id": 1, "browser_name": "💍" * 100},
            {"browser_id": 2, "browser_name": "x" * 101},
        ],
        "stored_systems": [
            {"os_id": DIMENSION_KEYS["iOS"], "os_name": "renamed"},
            {"os_id": 1},
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | _make_edge_case_logs(rng)


def _make_edge_case_logs(rng: random.Random) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime:
        return datetime.fromtimestamp(
            START_EPOCH_SECONDS + 43_200 * rng.randrange(-2, 6), UTC
        )

    attempts = [
        dict(
            zip(
                ("started_at", "ended_at"),
                sorted([random_timestamp(), random_timestamp()]),
                strict=True,
            )
        )
        | {
            "attempt_id": attempt_id,
            "run_id": rng.randrange(15),
            "job_name": rng.choice(["load", "relay"]),
            "outcome": rng.choice(
                ["succeeded", "failed", "failed", "failed", "cancelled", None]
            ),
        }
        for attempt_id in range(80)
    ]
    arrivals = [
        {"file_no": file_no, "arrived_at": random_timestamp()}
        for file_no in range(12)
        if file_no != 3
    ]
    return {"job_attempts": attempts, "product_arrivals": arrivals}


def _choose_typical_or_edge_case(
    rng: random.Random, typical_values: list, edge_cases: list
):
    return rng.choice(typical_values if rng.random() < 0.8 else [None, *edge_cases])


def _make_edge_case_url(rng: random.Random) -> str | None:
    path = rng.choice(["", "/", "//", *(f"/p{number}" for number in range(40))])
    typical_values = [f"https://shop.{tld}{path}" for tld in ("fr", "fr", "na", "com")]
    edge_cases = [
        *(
            "",
            "Undefine",
            "/relative/x",
            "https://",
            "shop.fr/a/b.html",
            "HTTPS://shop.fr/",
        ),
        *("https://SHOP.FR/p1", "http://shop.fr:8080/é", "https://shop.fr?q=/x#top"),
        *(
            "https://shop.fr/p1?x=1",
            "https://shop.fr/" + "💍" * 239,
            "https://shop.fr/" + "x" * 240,
        ),
    ]
    return _choose_typical_or_edge_case(rng, typical_values, edge_cases)


def _make_edge_case_number(rng: random.Random, max_value: int) -> str | None:
    edge_cases = [
        "",
        " ",
        " 7 ",
        "007",
        "+7",
        "-1",
        "7\n",
        "\t7",
        "17.5",
        "2147483648",
        "é",
        "٧",
    ]
    return _choose_typical_or_edge_case(
        rng, [str(number) for number in range(1, max_value + 1)], edge_cases
    )


def _make_edge_case_event(rng: random.Random) -> dict:
    day_offset = rng.choice([-31, -8, -7, 0, 0, 0, 0, 1, 12, 24])
    seconds = (
        START_EPOCH_SECONDS
        + day_offset * 86_400
        + rng.randrange(8) * 900
        + rng.choice([0, 0, 1, 59])
    )
    local_time = datetime.fromtimestamp(
        seconds + rng.choice([3600, 3600, 450, -450, 90_000]), UTC
    )
    option = {
        "option_label": rng.choice(["alloy", " Alloy "]),
        "value_label": rng.choice("aAb "),
    }
    utm_values = ["", "false", " FALSE ", "Mail", " mail", "ads"]
    return {
        "time_stamp": _choose_typical_or_edge_case(
            rng, [seconds], [0, -1, seconds * 1000, 946_684_800, 4_102_444_800]
        ),
        "ip": _choose_typical_or_edge_case(
            rng, ["10.0.0.1", "255.099.0.1", "1.256.1.1"], ["", "1.1.1.1\n", "::1"]
        ),
        "user_agent": _choose_typical_or_edge_case(
            rng, [CHROME, IPHONE], ["", "Firefox/7 Ubuntu Linux", "chrome/"]
        ),
        "resolution": _choose_typical_or_edge_case(
            rng, ["800x600"], ['line\nbreak "quoted" \\ é💍', "[1]"]
        ),
        "user_id_db": _choose_typical_or_edge_case(
            rng, [""], [""] * 30 + ["1", "2", "a@b.cd"]
        ),
        "device_id": _choose_typical_or_edge_case(
            rng, ["busy"] * 20 + [f"d{n}" for n in range(30)], ["", "💍", "ｚ"]
        ),
        "store_id": _make_edge_case_number(rng, 3),
        "local_time": _choose_typical_or_edge_case(
            rng,
            [f"{local_time:%Y-%m-%d %H:%M:%S}"],
            [
                *(
                    "",
                    "2020-02-30 10:00:00",
                    "2020-12-07 24:00:00",
                    "2020-12-07T10:00Z",
                ),
                *(
                    "2020-12-07 10:00:00.5",
                    "2020-12-07 10:00:00.000",
                    "2020-12-07 10:00:00\n",
                ),
                *("2021-01-01 00:00:00", "1969-12-31 23:59:59", "2020-1-7 10:00:00"),
            ],
        ),
        "show_recommendation": _choose_typical_or_edge_case(
            rng, ["true", "false"], ["True"]
        ),
        "current_url": _make_edge_case_url(rng),
        "referrer_url": _make_edge_case_url(rng),
        "email_address": _choose_typical_or_edge_case(
            rng, [""], [""] * 30 + ["a@b.cd", " A@b.cd", "a@b.cd\n", " "]
        ),
        "recommendation": _choose_typical_or_edge_case(rng, [False], [True]),
        "utm_source": _choose_typical_or_edge_case(rng, ["false"], utm_values),
        "utm_medium": rng.choice(utm_values),
        "collection": _choose_typical_or_edge_case(
            rng, EVENT_TYPES, ["", "unknown", "checkout>purchase"]
        ),
        "product_id": _make_edge_case_number(rng, 9),
        "option": _choose_typical_or_edge_case(
            rng, [[option]], [[], [None], [option, {}, option]]
        ),
    }


def _make_edge_case_records(
    rng: random.Random, behavior_docs: list[dict]
) -> list[dict]:
    invalid_payloads = [
        None,
        b"",
        b"null",
        b"[{}]",
        b"{}",
        b'{"ip": "1',
        b"{} x",
        b'{"ip": "\xff"}',
    ]
    field_overrides = [
        *(
            {"time_stamp": str(START_EPOCH_SECONDS)},
            {"time_stamp": START_EPOCH_SECONDS + 0.5},
            {"time_stamp": 2**63 - 1},
        ),
        *({"product_id": 7}, {"store_id": False}, {"user_agent": {"a": [1, None]}}),
        *(
            {"option": "[{}]"},
            {"option": {}},
            {"option": [1]},
            {"IP": "1.1.1.1", 'a" b': 1.5},
        ),
        *({"_id": None}, {"_id": "elsewhere"}, {"_id": ""}),
    ]
    rows, offset = [], 65_000
    for document in rng.choices(behavior_docs, k=len(behavior_docs)):
        offset += _choose_typical_or_edge_case(rng, [1], [1, 2, 300, 5_000]) or 1
        payload = _choose_typical_or_edge_case(
            rng,
            [document],
            [*invalid_payloads, *(document | override for override in field_overrides)],
        )
        sent_at = (
            document["time_stamp"]
            if 10**9 < (document["time_stamp"] or 0) < 2**31
            else START_EPOCH_SECONDS
        )
        delay = rng.choice([0, 0.25, 2, 3_600.9, 3_601, -3_600, 90_000])
        row = make_record(offset, payload, sent_at + delay, rng.choice([0, 0, 0, 1]))
        rows.append(
            row
            | {
                "topic": _choose_typical_or_edge_case(rng, ["behavior"], ["other"])
                or "unread"
            }
        )
    return rows


def _make_edge_case_commits(rng: random.Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "group_name": rng.choice(["loader", "relay", "audit"]),
            "topic": rng.choice(["behavior", "other", "gone"]),
            "partition_no": rng.randrange(3),
            "next_offset": _choose_typical_or_edge_case(
                rng, [rng.randrange(65_000, 200_000)], [0, 10**10]
            ),
            "committed_at": datetime.fromtimestamp(START_EPOCH_SECONDS, UTC),
        }
        for commit_id in range(45)
    ]


def _make_edge_case_countries() -> list[dict]:
    lines = [
        COUNTRY_HEADER,
        '"France, ""Free""",FR,FRA,004,ISO 3166-2:FR,Europe,West,"",150,155,""',
        "Again,fr,FRA,250,ISO 3166-2:FR,Europe,West,,150,155,",
        " Námibia ,NA,NAM,n/a,ISO 3166-2:NA,,South,,002,202,018",
        "Shifted,UK,UKK,826,ISO,3166-2:GB,Europe,North,,150,154,",
        "Nameless,,XXX,1,,,,,,,",
        "Short,SH",
        "",
    ]
    return [
        {"line_no": 10 + 3 * index, "line_text": line}
        for index, line in enumerate(lines)
    ]


def _make_edge_case_products() -> list[dict]:
    bodies = [
        '{"1": "One", "2": "Two", "2": "Two again", " 003 ": "", "x": "No id", "4": null}',
        json.dumps(
            {"1": "x" * 101, "5": "💍" * 100, "6": 6, "7": "7", "2147483648": "Large"}
        ),
        '{"8": "Cut off',
        '{"8": "Followed"} {}',
        '[{"8": "Listed"}]',
        "{}",
        '{"+1": "New \\"one\\" \\u00e9", "8": {"a": "b"}, "20": "Never viewed"}',
    ]
    return [{"file_no": file_no, "body": body} for file_no, body in enumerate(bodies)]


def _make_edge_case_fact(rng: random.Random) -> dict:
    hour_keys = [
        7122020,
        107122020,
        2306122020,
        1014122020,
        1030112020,
        516112020,
        101012020,
    ]
    return {
        "product_id": rng.choice([1, 1, 2, 3, 5, 7, *range(8, 20)]),
        "territory_id": rng.choice([DIMENSION_KEYS["fr"], DIMENSION_KEYS["fr"], -1, 5]),
        "date_id": rng.choice([*hour_keys, 2407122020, 1012021]),
        "os_id": rng.choice([DIMENSION_KEYS["iOS"], DIMENSION_KEYS["iOS"], 1, 9]),
        "browser_id": rng.choice(
            [DIMENSION_KEYS["Chrome"], DIMENSION_KEYS["Chrome"], 1, 2]
        ),
        "current_url": _choose_typical_or_edge_case(
            rng, ["https://shop.fr/"], [_make_edge_case_url(rng), "x" * 256]
        ),
        "referrer_url": _choose_typical_or_edge_case(
            rng, ["Undefine"], [_make_edge_case_url(rng), _make_edge_case_url(rng)]
        ),
        "store_id": rng.choice([1, 1, 2]),
        "total_view": rng.choice([0, 1, 1, 2, 5]),
    }


def _make_edge_case_batches(rng: random.Random, size: int) -> list[dict]:
    rows_by_key = {}
    for _ in range(size):
        row = _make_edge_case_fact(rng)
        row |= {
            "batch_id": rng.choice([-1, 0, 1, 70_000, 70_001]),
            "id": _choose_typical_or_edge_case(
                rng, [f"id-{rng.randrange(size - 30, size + 30)}"], ["x" * 101, ""]
            ),
            "product_id": _make_edge_case_number(rng, 2) or "01",
            "store_id": _make_edge_case_number(rng, 2),
            "referrer_url": row["referrer_url"] or "",
        }
        rows_by_key[tuple(row[name] for name in ("batch_id", *GRAIN_FIELDS))] = row
    rows = list(rows_by_key.values())
    return rows + rng.choices(rows, k=size // 5)
