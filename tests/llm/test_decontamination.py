"""Tests for benchmark decontamination. All items and their edited copies are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import decontamination
from footfall.llm.decontamination import drop_leaks, find_leaks, smith_waterman
from footfall.llm.jobs import benchmark_leaks, read_table
from footfall.session import create_small_dataframe

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@pytest.fixture
def benchmark(spark):
    return lambda rows: create_small_dataframe(
        spark, list(rows), {"item_id": "long", "text": "string"}
    )


def compute_reference_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for n, passage_word in enumerate(passage):
            diagonal = prev_row[n] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[n + 1] - 1, row[n] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[start:end])
    )


def test_sample_leaks_equal_verbatim_matches(spark, shop_data, sample_texts):
    items = [
        (n, plain(text))
        for n, text in read_table(spark, shop_data, "benchmark").collect()
    ]
    texts = {doc_id: plain(text) for doc_id, text in sample_texts.items()}
    expected = {
        (doc_id, n, 1.0)
        for doc_id in texts
        for n, item in items
        if item in texts[doc_id]
    }
    actual = (
        benchmark_leaks(spark, shop_data)
        .select("doc_id", "item_id", "similarity")
        .collect()
    )
    assert expected
    assert set(actual) == expected


def test_edited_leaks_match_brute_force_alignment(
    corpus, benchmark, prose, monkeypatch
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_SCAN", 400)
    rng = random.Random(4)
    items = [prose(length).split() for length in (20, 30, 45, 80)]
    texts = []
    for n in range(80):
        edits = [rng.choices("ksid", [24 - n // 4, 1, 1, 1])[0] for _ in items[n % 4]]
        edited_words = [
            {"k": word, "s": prose(1), "i": f"{word.upper()}, {prose(1)}", "d": ""}[
                edit
            ]
            for word, edit in zip(items[n % 4], edits, strict=True)
        ]
        texts.append(
            " ".join(
                [prose(n * 3), *edited_words[: None if n % 7 else 8], prose(n % 5 * 40)]
            )
        )
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := compute_reference_score(item, plain(text).split()))
        >= 0.9 * min(len(item), 50)
    }
    leaks_df = find_leaks(
        corpus(enumerate(texts)), benchmark(enumerate(map(" ".join, items)))
    )
    assert 50 < len(expected) < 70
    assert set(leaks_df.select("doc_id", "item_id", "score").collect()) == expected


def test_detects_frequently_copied_item_without_rare_seeds(corpus, benchmark, prose):
    prefix = "which of the following"
    middle = prose(12)
    suffix = prose(12)
    rows = [(n, f"{prose(5)} {prefix} {middle} changed {suffix}") for n in range(300)]
    rows += [(n, f"{prefix} {prose(30)}") for n in range(300, 600)]
    clean_df = drop_leaks(
        corpus(rows), benchmark([(1, f"{prefix} {middle} word {suffix}")])
    )
    assert clean_df.columns == corpus(rows).columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(300, 600))


def test_handles_nulls_duplicates_and_long_texts(corpus, benchmark, prose):
    item = prose(20)
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, f"{item} {item}"),
        (3, f"{item} {item}"),
    ]
    rows += [(4, f"{prose(200_000)} {item}"), (5, "too short to tell")]
    items = [(1, item), (1, item), (None, item), (2, None), (3, "too short to tell")]
    assert set(find_leaks(corpus(rows), benchmark(items)).collect()) == {
        (doc_id, item_id, 40, 1.0, start, start + 20)
        for doc_id, start in [(3, 0), (4, 200_000)]
        for item_id in (1, None)
    }


def test_empty_tables_have_no_leaks(corpus, benchmark, prose):
    assert find_leaks(corpus([]), benchmark([(1, prose(9))])).collect() == []
    assert drop_leaks(corpus([(1, prose(9))]), benchmark([])).count() == 1
    assert drop_leaks(corpus([(1, prose(9))]), benchmark([(1, "")])).count() == 1
