"""Tests for PII detection. All personal data is synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import personal_data
from footfall.llm.jobs import personal_data_scan
from footfall.llm.mentions import SEED_KINDS, find_seed_mentions
from footfall.llm.personal_data import find_personal_data
from tests.llm.plain import collect_by_doc_id, format_matched_spans, sha256


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    luhn_digits = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0000",
    "1.2",
    "255",
    "256",
    "٣",
    "😀",
]


def extract_detected_texts(findings, rows):
    texts = {doc_id: text for doc_id, text in rows}
    spans = findings.spans.filter("kind = 'identifier'").collect()
    return sorted(texts[span.doc_id][span.start : span.end] for span in spans)


@settings(deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_seed_mentions_match_reference_regexes(text):
    seeds = sorted(
        find_seed_mentions(text), key=lambda m: (m.start, SEED_KINDS.index(m.kind))
    )
    assert ",".join(
        f"{m.kind}:{m.start}:{m.end}" for m in seeds
    ) == format_matched_spans(text, RULES)


def test_sample_report_matches_reference(spark, shop_data, sample_texts):
    report = collect_by_doc_id(personal_data_scan(spark, shop_data))
    assert report.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        expected, row = format_matched_spans(text, RULES), report[doc_id]
        assert (row.base_sha256, row.spans) == (sha256(expected), expected)
        assert [row[f"n_{kind}"] for kind in SEED_KINDS] == list(
            map(expected.count, SEED_KINDS)
        )


def test_bootstrapping_finds_new_patterns_and_identifiers_each_iteration(
    corpus, prose, monkeypatch
):
    monkeypatch.setattr(personal_data, "PATTERN_BYTES_PER_SCAN", 50)
    lines = [f"Reach me at user{n}@example.com" for n in range(30)]
    lines += [f"reach me at: 555 010 00{n}" for n in range(3)]
    lines += [f"my pager is 555 010 00{n % 3}" for n in range(30)]
    lines += [
        "my pager is pg_4711",
        "the code pg_4711",
        "build 20240101",
        "at 20240102",
    ]
    lines += ["look at this, it is fine"] * 100
    rows = [(n, f"{prose(3)} {line} {prose(3)}") for n, line in enumerate(lines)]

    one_iteration, two_iterations = (
        find_personal_data(corpus(rows), iterations=n) for n in (1, 2)
    )
    phone_numbers = sorted([f"555 010 00{n}" for n in range(3)] * 11)
    assert extract_detected_texts(one_iteration, rows) == phone_numbers
    assert extract_detected_texts(two_iterations, rows) == [
        *phone_numbers,
        "pg_4711",
        "pg_4711",
    ]
    patterns = {row.pattern for row in two_iterations.patterns.collect()}
    assert patterns == {"reach me at *", "me at *", "my pager is *", "pager is *"}


def test_handles_nulls_duplicates_and_long_texts(corpus):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " @x.y" * 20_000 + " 10.0.0.1"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@example.com"),
        (3, long_text),
        (4, "write to id_12345"),
    ]
    rows += [(5, "write to a@example.com")] * 20
    spans = find_personal_data(corpus(rows)).spans.collect()
    end = len(long_text)
    assert sorted(spans) == [(3, "ip", end - 8, end, 1.0), (5, "email", 9, 22, 1.0)]


def test_empty_table_has_no_findings(corpus):
    assert [df.count() for df in find_personal_data(corpus([]))] == [0, 0]
