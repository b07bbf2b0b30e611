import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from footfall.llm.order_minhash import (
    CHARACTER,
    as_hex,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from footfall.session import create_small_dataframe
from tests.inspecting import get_query_plan


def brute_force_order_minhash(text):
    """Return the two lowest-ranked k-mer hashes under each slot's permutation, in text order."""
    words, occurrences, hashes = text.split(), Counter(), []
    for pos in range(max(len(words) - 1, 1)):
        kmer_hash = 42
        for word in words[pos : pos + 2]:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        (high_bits,) = struct.unpack("<i", struct.pack("<I", kmer_hash >> 32))
        if occurrences[high_bits]:
            seed = xxhash.xxh64_intdigest(struct.pack("<q", high_bits), 42)
            kmer_hash = xxhash.xxh64_intdigest(
                struct.pack("<i", occurrences[high_bits]), seed
            )
        occurrences[high_bits] += 1
        hashes += struct.unpack("<q", struct.pack("<Q", kmer_hash >> 32 << 32))

    def select_min_hashes(offset):
        ranked = sorted(
            range(len(hashes)), key=lambda pos: (hashes[pos] - offset) % 2**64
        )
        return [hashes[pos] for pos in sorted((ranked * 2)[:2])]

    return [select_min_hashes(slot * 2**58 - 2**63) for slot in range(64)]


@pytest.fixture
def alike(spark):
    def compute_similarities(pairs, **options):
        pairs_df = create_small_dataframe(spark, pairs, {"a": "string", "b": "string"})
        similarities_df = pairs_df.select(
            fingerprint_similarity(
                fingerprint("a", **options), fingerprint("b", **options)
            )
        )
        return [similarity for (similarity,) in similarities_df.collect()]

    return compute_similarities


def test_fingerprints_match_brute_force(spark, prose):
    rng = random.Random(2)
    texts = [prose(n) for n in (0, 1, 2, 3, 40, 700)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in (5, 64, 500)] + ["é " * 300]
    rows = [(text, brute_force_order_minhash(text)) for text in texts]
    df = create_small_dataframe(
        spark, rows, {"text": "string", "picked": "array<array<long>>"}
    )
    comparison_df = df.select(
        fingerprint("text"), F.transform("picked", lambda pair: F.hash(pair))
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_similarity_decreases_with_edit_count(alike, prose):
    words = prose(1_000).split()
    edited = [
        [w if n % gap else prose(1) for n, w in enumerate(words)]
        for gap in (50, 8, 3, 1)
    ]
    similarities = alike(
        [(" ".join(words), " ".join(other)) for other in [words, *edited]], slots=256
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_reordering_and_repetition_reduce_similarity_of_equal_word_sets(alike, prose):
    first, second = prose(500), prose(500)
    pairs = [(f"{first} {second}", f"{second} {first}"), ("a b " * 50, "a b " * 900)]
    swapped_similarity, repeated_similarity = alike(pairs)
    assert 0.3 < swapped_similarity < 0.7
    assert repeated_similarity < 0.1


def test_character_kmers_support_texts_without_spaces(alike, prose):
    text = prose(300).replace(" ", "")
    assert alike([(text, text + "x")], unit=CHARACTER, kmer_size=6)[0] > 0.9


def test_handles_nulls_duplicates_and_long_texts(corpus, prose):
    prefix = "spam " * 100_000
    rows = [(1, None), (2, ""), (3, "\n"), (4, "a"), (4, "a"), (None, "b")]
    rows += [(5, prefix), (6, prefix + prose(50_000))]
    fingerprints_df = fingerprint_documents(corpus(rows)).select(
        "doc_id", as_hex("fingerprint")
    )
    doc_ids, digests = zip(*sorted(fingerprints_df.collect()), strict=True)
    assert doc_ids == (1, 2, 3, 4, 4, 5, 6)
    assert [digests.index(digest) for digest in digests] == [0, 0, 0, 3, 3, 5, 6]
    assert {len(digest) for digest in digests} == {512}
    assert fingerprint_documents(corpus([])).collect() == []


def test_fingerprinting_uses_no_shuffle_or_python_udfs(spark, shop_data):
    plan = get_query_plan(
        fingerprint_documents(spark.read.parquet(f"{shop_data}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
