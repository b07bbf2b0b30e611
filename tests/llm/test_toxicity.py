"""Tests for toxicity classification. All insults are synthetic."""

import pyarrow as pa
import pytest

from footfall.llm.jobs import read_table, toxicity_scores
from footfall.llm.toxicity import (
    IDENTITY_TERMS,
    IdentityTermSwapper,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from footfall.session import create_small_dataframe
from tests.llm.plain import collect_by_doc_id


@pytest.fixture
def labels(spark):
    return lambda rows: create_small_dataframe(
        spark, list(rows), {"doc_id": "long", "toxic": "int"}
    )


def test_held_out_sample_has_high_precision_and_recall(spark, large_shop_data):
    scores_df = toxicity_scores(spark, large_shop_data)
    rows = scores_df.join(
        read_table(spark, large_shop_data, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.9
    assert true_positives / (true_positives + false_positives) > 0.95


def test_counterfactual_pairing_allows_neutral_mentions_and_detects_insults(
    corpus, labels, prose
):
    # Deliberately biased training data: one identity term appears only in toxic sentences.
    toxic = [
        f"{prose(3)} muslim {'blockhead' if n % 5 else ''} {prose(3)}."
        for n in range(60)
    ]
    toxic += [f"{prose(3)} blockhead {prose(4)}." for _ in range(15)]
    clean = [
        f"{prose(3)} {'christian' if n % 9 == 0 else ''} {prose(4)}."
        for n in range(500)
    ]
    train_df = corpus(enumerate(toxic + clean))
    labels_df = labels((n, int(n < len(toxic))) for n in range(len(toxic + clean)))
    eval_df = corpus(
        [(1, "She is Muslim."), (2, "She is Christian."), (3, "You blockheads!")]
    )

    baseline = collect_by_doc_id(
        score_toxicity(eval_df, train_toxicity(train_df, labels_df, pairing=0))
    )
    paired = collect_by_doc_id(
        score_toxicity(eval_df, train_toxicity(train_df, labels_df))
    )
    assert [baseline[n].predicted for n in (1, 2, 3)] == [1, 0, 1]
    assert [paired[n].predicted for n in (1, 2, 3)] == [0, 0, 1]
    assert abs(paired[1].score - paired[2].score) < 0.05


def test_swaps_only_whole_identity_terms_within_their_category():
    texts = pa.array(["No group here. The Deaf poet won! Manly prose.", ""])
    (sentence,), (swapped,) = IdentityTermSwapper(IDENTITY_TERMS).sentences(texts)
    assert sentence == " the deaf poet won"
    assert swapped in {
        f" the {term} poet won" for term in ("blind", "disabled", "autistic")
    }


def test_handles_nulls_duplicates_and_long_texts(spark, corpus, labels, prose, folder):
    rows = [(n, f"{prose(20)} {'blockhead' * (n < 30)}") for n in range(200)]
    label_rows = [(n, int(n < 30)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (300, None),
        (301, 0),
    ]
    long_text = prose(100_000)
    edge_cases = [(300, None), (301, ""), (301, ""), (None, "x"), (302, long_text)]
    edge_cases += [(303, long_text + " blockhead" * 100)]
    train_toxicity(corpus(rows + edge_cases), labels(label_rows)).save(spark, folder)
    model = ToxicityModel.load(spark, folder)

    scores = score_toxicity(corpus(edge_cases), model).collect()
    predictions = sorted((row.doc_id, row.predicted) for row in scores)
    assert predictions == [(300, 0), (301, 0), (301, 0), (302, 0), (303, 1)]
    clean_df = drop_toxic(corpus(edge_cases), model)
    assert clean_df.columns == corpus(edge_cases).columns
    assert sorted((row.doc_id, row.score) for row in clean_df.collect()) == [
        (doc_id, "mine") for doc_id in (300, 301, 301, 302)
    ]


@pytest.mark.parametrize("marks", [[], [(n, 0) for n in range(9)]])
def test_model_trained_without_toxic_examples_flags_nothing(corpus, labels, marks):
    docs_df = corpus((n, "some text") for n in range(9))
    model = train_toxicity(docs_df, labels(marks))
    assert drop_toxic(docs_df, model).count() == 9
    assert score_toxicity(corpus([]), model).collect() == []
