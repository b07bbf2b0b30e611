import random
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import jaccard_join
from footfall.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from footfall.llm.jobs import near_duplicates
from footfall.llm.segments import Partitioning, sharing_owners
from tests.llm.plain import split_words


def brute_force_jaccard_components(rows, shingle_size, threshold):
    """Compare all pairs and return (doc_id, n_shingles, component_id, n_links) rows."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    min_jaccard, component_ids, degrees = (
        Fraction(str(threshold)),
        [doc_id for doc_id, _ in rows],
        [0] * len(rows),
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component == max_id else component
                for component in component_ids
            ]
    return sorted(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
            strict=True,
        )
    )


@pytest.fixture
def families(prose):
    """Generate repeatedly edited texts of varying length, so many pairs are near the threshold."""
    rng, texts = random.Random(3), []
    for length in [*range(1, 30), 45, 70, 100, 150, 230, 340, 500]:
        variants = [prose(length).split()]
        for _ in range(60 if length == 150 else 9):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 100)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = prose(rng.randint(0, 2)).split()
            variants.append(
                words + prose(rng.choice([0, 0, length // 9, length // 4])).split()
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_groups_match_brute_force(spark, shop_data, sample_texts):
    actual = near_duplicates(spark, shop_data).collect()
    assert sorted(actual) == brute_force_jaccard_components(
        list(sample_texts.items()), 3, 0.9
    )


@pytest.mark.parametrize(
    ("size", "threshold", "count_links"),
    [(3, 0.9, True), (5, 0.8, False), (1, 0.5, True)],
)
def test_near_threshold_pairs_match_brute_force_across_small_blocks(
    corpus, families, monkeypatch, size, threshold, count_links
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 4)
    actual = near_duplicate_groups(
        corpus(families), size, threshold, count_links
    ).collect()
    expected = brute_force_jaccard_components(families, size, threshold)
    assert sorted(actual) == [row[: 3 + count_links] for row in expected]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 2))),
    st.lists(st.integers(0, 20)),
)
def test_finds_shared_signatures_across_batch_boundaries(postings, split_points):
    postings.sort(key=itemgetter(0))
    rows = pa.record_batch(
        [pa.array(map(itemgetter(i), postings), pa.int64()) for i in (0, 1)],
        names=["signature", "owner"],
    )
    boundaries = sorted(
        min(offset, len(rows)) for offset in [0, *split_points, len(rows)]
    )
    actual = sharing_owners(rows[start:end] for start, end in pairwise(boundaries))
    expected = [
        owner
        for (signature, owner), _ in groupby(postings)
        if len(
            {
                other_owner
                for other_sig, other_owner in postings
                if other_sig == signature
            }
        )
        > 1
    ]
    assert [
        owner for batch in actual for owner in batch["owner"].to_pylist()
    ] == expected


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts pairwise set comparisons within tiles."""
    counter = spark.sparkContext.accumulator(0)
    original_links = Partitioning.links

    def count_comparisons(self, sets):
        counter.add(len(sets.sizes) * (len(sets.sizes) - 1) // 2)
        return original_links(self, sets)

    monkeypatch.setattr(Partitioning, "links", count_comparisons)
    return counter


def test_avoids_pairwise_comparison_for_boilerplate_and_large_groups(
    corpus, prose, comparisons
):
    boilerplate, original = prose(150), prose(200)
    rows = [(n, f"{boilerplate} {prose(60)}") for n in range(1_000)]
    rows += [(n, f"{original} {prose(3)}") for n in range(1_000, 2_000)]
    groups = (
        near_duplicate_groups(corpus(rows), count_links=True)
        .drop("n_shingles")
        .collect()
    )
    assert sorted(groups) == [
        (n, min(n, 1_000), 999 * (n >= 1_000)) for n in range(2_000)
    ]
    assert comparisons.value < len(rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_nulls_duplicates_and_long_texts(corpus, prose):
    long_text = prose(150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (5, "a\tB"),
        (None, "a b"),
    ]
    rows += [
        (7, long_text),
        (6, long_text + " end"),
        (8, long_text[:300_000]),
        (8, "other text"),
    ]
    docs_df = corpus(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        8,
        8,
    ]


def test_empty_table_has_no_groups(corpus):
    assert near_duplicate_groups(corpus([]), count_links=True).collect() == []
