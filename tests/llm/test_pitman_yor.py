import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import seating
from footfall.llm.bigram_grid import Grid
from footfall.llm.jobs import language_model_scores
from footfall.llm.pitman_yor import SamplerConfig, score_documents
from footfall.llm.seating import Restaurants
from tests.llm.plain import collect_by_doc_id, split_words

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def compute_exact_table_distribution(level, customers, other_tables, parent_prob):
    """Compute the distribution of a dish's table count by enumerating all seating arrangements."""
    seating_weights = {(): 1.0}
    for _ in range(customers):
        next_weights = Counter()
        for sizes, weight in seating_weights.items():
            new_table_weight = (
                level.strength + level.discount * (other_tables + len(sizes))
            ) * parent_prob
            next_weights[(*sizes, 1)] += weight * new_table_weight
            for n, size in enumerate(sizes):
                updated_sizes = (*sizes[:n], size + 1, *sizes[n + 1 :])
                next_weights[updated_sizes] += weight * (size - level.discount)
        seating_weights = next_weights
    weights = np.bincount(
        list(map(len, seating_weights)), list(seating_weights.values())
    )
    return weights / weights.sum()


@pytest.mark.parametrize("customers", [1, 2, 5, 9])
def test_reseating_follows_chinese_restaurant_process(customers):
    level, n_samples = Restaurants(0.6, 2.0), 100_000
    tables = level.reseat(
        np.full(n_samples, customers), 7, 0.2, np.random.default_rng(0)
    )
    frequencies = np.bincount(tables, minlength=customers + 1) / n_samples
    assert frequencies == pytest.approx(
        compute_exact_table_distribution(level, customers, 7, 0.2), abs=0.01
    )


@pytest.mark.parametrize(
    ("others", "parent"), [(50, 0.001), (3_000, 0.02), (100, 0.4), (10**6, 0.01)]
)
def test_asymptotic_sampler_approximates_exact_sampler_for_large_counts(
    monkeypatch, others, parent
):
    def estimate_mean_table_count():
        rng = np.random.default_rng(0)
        return (
            Restaurants(0.8, 5.0)
            .reseat(np.full(2_000, 1_000), others, parent, rng)
            .mean()
        )

    asymptotic_mean = estimate_mean_table_count()
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 1_024)
    assert asymptotic_mean == pytest.approx(estimate_mean_table_count(), rel=0.05)


def test_sample_counts_are_exact_and_scores_beat_unigram_baseline(
    spark, shop_data, sample_texts
):
    rows = collect_by_doc_id(language_model_scores(spark, shop_data))
    tokens = {doc_id: [*split_words(text), ""] for doc_id, text in sample_texts.items()}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        n_in_vocab = sum(token in counts for token in doc_tokens)
        unigram_score = sum(
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in doc_tokens
        )
        assert rows[doc_id][:5] == (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            n_in_vocab,
            total,
        )
        assert rows[doc_id].base_score == pytest.approx(unigram_score, rel=1e-9)
    assert sum(rows[n].score > rows[n].base_score for n in held_out) > 0.95 * len(
        held_out
    )


def test_scores_depend_on_word_order_and_probabilities_sum_to_one(corpus):
    rng = random.Random(5)
    train_texts = [
        " ".join(rng.choices(["a b c", "a c", "b"], [8, 1, 1], k=4)) for _ in range(300)
    ]
    words = ["a", "b", "c", "unseen"]
    eval_texts = [
        "",
        *words,
        *(f"{u} {w}" for u in words for w in words),
        "a b c",
        "c b a",
    ]
    rows = [
        *enumerate(train_texts),
        *((-1 - n, text) for n, text in enumerate(eval_texts)),
    ]
    scores = collect_by_doc_id(
        score_documents(corpus(rows), F.col("doc_id") >= 0, FAST_SAMPLER)
    )
    probs = {text: 10 ** scores[-1 - n].score for n, text in enumerate(eval_texts)}
    assert probs["a b c"] > 100 * probs["c b a"]

    # In a bigram model, appending a word multiplies a text's probability by one of these factors.
    factors = np.array([[probs[f"{u} {w}"] / probs[u] for w in words] for u in words])
    nonempty_probs = np.array([probs[u] for u in words]) @ np.linalg.inv(
        np.eye(len(words)) - factors
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-6)


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_and_skewed_bigram_scores_are_independent_of_routing(corpus, prose):
    rows = [
        (1, None),
        (2, " "),
        (3, "x y"),
        (3, "x y"),
        (None, "z"),
        (4, "spam " * 200_000),
    ]
    docs_df = corpus(rows + [(n, prose(30)) for n in range(5, 60)])
    direct_scores = collect_by_doc_id(
        score_documents(docs_df, sampler=FAST_SAMPLER, grid=Grid(4))
    )
    relayed_df = score_documents(
        docs_df.repartition(5), sampler=FAST_SAMPLER, grid=Grid(4, fan_out=3)
    )
    assert collect_by_doc_id(relayed_df) == direct_scores
    assert [direct_scores[n].n_tokens for n in (1, 2, 3, 4)] == [1, 1, 6, 200_001]
    assert direct_scores[4].perplexity < 1.1


def test_handles_empty_training_set_and_empty_input(corpus):
    (row,) = score_documents(corpus([(1, "a b")]), F.lit(None), FAST_SAMPLER).collect()
    assert row == (1, 3, 0, 0, 0, 0, 1)
    assert score_documents(corpus([]), sampler=FAST_SAMPLER).collect() == []
