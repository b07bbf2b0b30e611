import random
from collections import Counter

import pytest

from footfall.operators import graph, propagation
from footfall.plans.visits.jobs import click_depth, page_importance, visitor_identities
from tests import made_up
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_tuples,
    run_reference_sql,
)


def compute_reference_page_rank(edges):
    pages = {page for source, target, _ in edges for page in (source, target)}
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_mass = sum(
            score for page, score in scores.items() if page not in out_weights
        )
        next_scores = dict.fromkeys(pages, (0.15 + 0.85 * dangling_mass) / len(pages))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return [(page, score, in_weights[page]) for page, score in scores.items()]


def test_page_importance_matches_reference_page_rank(spark, shop_data):
    edges = to_sorted_tuples(run_reference_sql(shop_data, "page_moves"))
    assert_rows_equal(
        page_importance(spark, shop_data), compute_reference_page_rank(edges)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_page_importance_handles_edge_case_urls(spark, awkward_data):
    edges = to_sorted_tuples(run_reference_sql(awkward_data, "page_moves"))
    assert_rows_equal(
        page_importance(spark, awkward_data), compute_reference_page_rank(edges)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_splitting_high_degree_nodes_preserves_results(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(propagation, "LINKS_PER_PIECE", 1)
    edges = to_sorted_tuples(run_reference_sql(awkward_data, "page_moves"))
    assert_rows_equal(
        page_importance(spark, awkward_data), compute_reference_page_rank(edges)
    )
    assert_matches_reference_sql(
        click_depth(spark, awkward_data), awkward_data, "click_depth"
    )


def test_click_depth_follows_a_long_chain_and_ignores_cycles(spark, data_of):
    chain = [
        "https://shop.fr/",
        *(f"https://shop.fr/{number}" for number in range(1, 21)),
    ]
    unreachable_pages = ["https://shop.fr/a", "https://shop.fr/b"]
    edges = [
        *zip(chain, chain[1:], strict=False),
        (chain[-1], chain[1]),
        unreachable_pages,
        unreachable_pages[::-1],
        (unreachable_pages[0], chain[5]),
    ]
    events = [
        made_up.make_event(referrer_url=source, current_url=target)
        for source, target in edges
    ]
    assert_rows_equal(
        click_depth(spark, data_of(behavior_docs=made_up.documents(events))),
        [
            *((page, depth) for depth, page in enumerate(chain)),
            *((page, None) for page in unreachable_pages),
        ],
    )


def test_identity_resolution_converges_quickly_on_long_device_chain(
    spark, data_of, monkeypatch
):
    calls = []
    original_lowest_neighbours = graph._lowest_neighbours

    def lowest_neighbours_spy(edges, seed):
        calls.append(seed)
        return original_lowest_neighbours(edges, seed)

    monkeypatch.setattr(graph, "_lowest_neighbours", lowest_neighbours_spy)
    devices = [f"d{number:04d}" for number in range(1_000)]
    # Synthetic logins: adjacent devices alternately share a user ID or an email address.
    events = [
        made_up.make_event(
            device_id=device, user_id_db=str(n // 2), email_address=f" M{(n + 1) // 2}"
        )
        for n, device in enumerate(devices)
    ]
    events.append(
        made_up.make_event(device_id="alone", user_id_db="m3", email_address="3")
    )
    random.Random(1).shuffle(events)
    assert_rows_equal(
        visitor_identities(spark, data_of(behavior_docs=made_up.documents(events))),
        [*((device, "d0000", 1_000) for device in devices), ("alone", "alone", 1)],
    )
    assert len(calls) <= 15
