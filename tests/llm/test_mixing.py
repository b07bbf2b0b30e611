from collections import Counter

import pytest

from footfall.llm.jobs import cycled_weights, source_mix
from footfall.llm.mixing import mix_sources, plan_mix
from footfall.session import create_small_dataframe
from tests.llm.plain import collect_by_doc_id, split_words


@pytest.fixture
def weights(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, {"source": "string", "weight": "double"}
    )


def compute_capped_targets(sizes, weights):
    """Cap each source's weighted target at three times its size and redistribute the excess."""
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {s: scale * weights[s] for s in uncapped}
        targets |= capped


def assert_near_targets(rows, weights):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in compute_capped_targets(sizes, weights).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )


def test_sample_mix_meets_targets(spark, shop_data, sample_texts):
    rows = source_mix(spark, shop_data).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    sources = sorted({row.source for row in rows})
    assert_near_targets(
        rows, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_source_meets_target_and_small_sources_are_capped(corpus):
    rows = [(n, "w " * (1 + n % 4), "hot") for n in range(20_000)]
    rows += [(-1, "one two", "Z"), (-2, None, "blank"), (-3, "w " * 7_000, "é")]
    rows += [(-n, "a b c d e", None) for n in range(4, 3_000)] + [
        (None, "lost", "other")
    ]
    docs_df = corpus(rows)
    plan = plan_mix(docs_df, cycled_weights(docs_df)).collect()
    assert len(plan) == len(rows) - 1
    assert_near_targets(plan, {"Z": 5, "blank": 2, "hot": 1, "é": 5, None: 2})


def test_smaller_budget_selects_subset_of_larger_budget(corpus, weights):
    docs_df = corpus((n, "w " * (1 + n % 7), "ab"[n % 2]) for n in range(600))
    weights_df = weights(("a", 3.0), ("b", 1.0))
    small_plan, large_plan = (
        collect_by_doc_id(plan_mix(docs_df, weights_df, budget))
        for budget in (700, 2_000)
    )
    assert all(small_plan[n].copies <= large_plan[n].copies for n in range(600))
    assert sum(row.taken for row in small_plan.values()) == pytest.approx(700, abs=7)


def test_mix_preserves_rows_and_excludes_unweighted_sources(corpus, weights):
    docs_df = corpus(
        [(1, "a b", "x"), (1, "a b", "x"), (2, "c " * 50, "y"), (3, "d", "z")]
    )
    weights_df = weights(("x", 1.0), ("x", 1.0), ("y", None), ("absent", 9.0))
    assert (
        mix_sources(docs_df, weights_df).collect()
        == docs_df.filter("doc_id = 1").collect() * 3
    )


def test_empty_table_produces_empty_mix(corpus):
    assert plan_mix(corpus([]), cycled_weights(corpus([]))).collect() == []
