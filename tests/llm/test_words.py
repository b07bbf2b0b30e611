import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.corpus import Steps
from footfall.llm.expressions import count_leading, running_totals
from footfall.llm.vectors import find, pack, unpack
from footfall.llm.words import (
    hash_strings,
    split_lowercase_words,
    hash_ngrams,
    split_alphanumeric_words,
    rebatch_by_bytes,
)
from footfall.sources.workspace import Folder
from tests.llm.plain import split_words

TEXTS = st.lists(st.text("aAbÉ \t\n\x0b\x0c\r\x1c\xa0\x00😀", max_size=12), max_size=6)


def decode_words(words):
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [
        flat_words[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    array = pa.array(["cut off", *texts], pa.string()).slice(1)
    assert decode_words(split_lowercase_words(array)) == [
        split_words(text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    words = split_lowercase_words(pa.array(texts, pa.string()))
    hashes, _ = hash_ngrams(words.hashes(), words.offsets, size)
    ngrams = [
        tuple(w[i : i + size])
        for w in decode_words(words)
        for i in range(len(w) - size + 1)
    ]
    assert (
        len(set(zip(hashes.tolist(), ngrams, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_alphanumeric_split_ignores_unicode_case_and_punctuation():
    words = split_alphanumeric_words(pa.array(["«Éte», l’an—2020!", "", "a_b"]))
    assert decode_words(words) == [["éte", "l", "an", "2020"], [], ["a", "b"]]


def test_anagrams_and_prefixes_hash_differently():
    strings = ["", "\0", "\0\0", "ab", "ba", "abb", "a" * 9_999, "a" * 10_000]
    assert len(set(hash_strings(pa.array(strings)))) == len(strings)


@settings(deadline=None)
@given(st.lists(TEXTS), st.integers(1, 60))
def test_rebatching_preserves_all_rows_in_order(batches, batch_bytes):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, batch_bytes)
    ]
    assert all(output_batches)
    assert sum(output_batches, []) == sum(batches, [])


def test_pack_round_trip_preserves_values_and_dtypes():
    arrays = [
        np.array([2**64 - 1, 0], np.uint64),
        np.zeros(0, np.int8),
        np.arange(9.0)[::2],
    ]
    for original, unpacked in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert original.dtype == unpacked.dtype
        assert original.tolist() == unpacked.tolist()


def test_find_returns_match_indices_in_both_arrays():
    hashes = np.array([9, 3, 2**63, 4], np.uint64)
    assert [a.tolist() for a in find(np.array([3, 2**63], np.uint64), hashes)] == [
        [1, 2],
        [0, 1],
    ]
    assert [a.tolist() for a in find(np.zeros(0, np.uint64), hashes)] == [[], []]


def test_running_totals_and_binary_search_across_array_sizes(spark):
    size = F.col("id").cast("int")
    df = spark.range(600).select(
        size,
        running_totals(F.array_repeat(F.lit(2), size)),
        count_leading(size, lambda index: index < 300),
    )
    for count, totals, leading_count in df.collect():
        assert totals == list(range(2, 2 * count + 1, 2))
        assert leading_count == min(count, 300)


def test_steps_clean_up_only_stored_intermediates(spark):
    with Steps(spark) as steps:
        intermediate_df = steps.store(spark.range(3))
        retained_df = steps.keep(spark.range(4))
        steps.release(retained_df)
        files = intermediate_df.inputFiles()
    assert retained_df.count() == 4
    assert not any(Folder(spark, file).is_single_file() for file in files)
