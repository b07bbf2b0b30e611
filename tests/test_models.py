"""Evaluate models on held-out data, using metrics computed independently of the library."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from footfall.functions.clock import epoch_seconds
from footfall.models import propensity
from footfall.models.segments import COUNT_COLUMNS
from footfall.plans.catalog import build_sql
from footfall.plans.inputs import Inputs
from footfall.plans.models import jobs
from tests import made_up
from tests.comparing import (
    assert_rows_equal,
    to_sorted_tuples,
    run_sql,
    run_reference_sql,
)
from tests.inspecting import read_stored_table

CUTOFF = epoch_seconds(jobs.TRAINING_CUTOFF)
FIRST_HOUR = epoch_seconds(date(2020, 11, 6))
FORECAST_START = epoch_seconds(date(2020, 12, 25))


def read_quality_metrics(spark, folder):
    return read_stored_table(spark, folder, "quality").first()


@pytest.fixture
def with_other_future(data_of):
    """Return a factory for the edge-case data plus a new device's events from a given time."""

    def build(start_ts):
        extra_events = [
            made_up.make_event(
                _id=f"x{n}",
                device_id="new",
                time_stamp=start_ts + 60 * n,
                collection=event_type,
            )
            for n, event_type in enumerate(made_up.EVENT_TYPES * 5)
        ]
        return data_of(
            behavior_docs=made_up.make_edge_case_tables()["behavior_docs"]
            + extra_events
        )

    return build


def assert_scores_later_sessions(scored_df, data_dir):
    sessions_sql = f"""
        SELECT device_id, session_no, count(*) FILTER (collection = 'add_to_cart') > 0
        FROM ({build_sql("session_events")}) GROUP BY 1, 2 HAVING min(time_stamp) >= {CUTOFF}
    """
    assert_rows_equal(
        scored_df.drop("score"), to_sorted_tuples(run_sql(data_dir, sessions_sql))
    )
    assert scored_df.toPandas().score.between(0, 1).all()


def test_cart_scores_meet_auc_and_calibration_thresholds(
    spark, large_shop_data, folder
):
    scored_df = jobs.cart_propensity(spark, large_shop_data, folder)
    assert_scores_later_sessions(scored_df, large_shop_data)
    scored_pdf = scored_df.toPandas()
    n_pos = scored_pdf.carted.sum()
    n_neg = (~scored_pdf.carted).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.carted].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6
    assert abs(scored_pdf.score.mean() - scored_pdf.carted.mean()) <= 0.05
    assert read_quality_metrics(spark, folder).auc == pytest.approx(auc, abs=1e-3)


def test_cart_scores_ignore_other_sessions_after_cutoff(
    spark, awkward_data, with_other_future
):
    scored_df = jobs.cart_propensity(spark, awkward_data)
    assert_scores_later_sessions(scored_df, awkward_data)
    perturbed_df = jobs.cart_propensity(spark, with_other_future(CUTOFF))
    assert_rows_equal(
        perturbed_df.where("device_id <> 'new'"), to_sorted_tuples(scored_df)
    )


def test_model_scores_without_being_saved(spark, awkward_data):
    features_df = propensity.session_features(Inputs(spark, awkward_data).documents)
    scored_df = propensity.score(propensity.train(features_df), features_df)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == features_df.count()


def get_seen_before_and_after_cutoff(data_dir):
    before, after = defaultdict(set), defaultdict(set)
    for device, _, product, view_ts in to_sorted_tuples(
        run_reference_sql(data_dir, "human_views")
    ):
        (before if view_ts < CUTOFF else after)[device].add(product)
    return before, after


def validate_recommendations(recommendations_df, seen):
    catalogue = set().union(*seen.values())
    rows = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        rows[row.device_id].append(row)
    assert rows.keys() <= seen.keys()
    recommendations = {
        device: {row.product_id for row in rows[device]} for device in seen
    }
    for device, products in recommendations.items():
        expected_size = min(10, len(catalogue) - len(seen[device]))
        scores = [r.score for r in rows[device]]
        assert len(products) == expected_size
        assert products <= catalogue
        assert products.isdisjoint(seen[device])
        assert [row.place for row in rows[device]] == list(range(1, expected_size + 1))
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, large_shop_data, folder):
    seen, holdout = get_seen_before_and_after_cutoff(large_shop_data)
    recommendations = validate_recommendations(
        jobs.product_recommendations(spark, large_shop_data, folder), seen
    )
    device_counts = Counter(
        product for products in seen.values() for product in products
    )
    ranking = sorted(
        device_counts, key=lambda product: (-device_counts[product], product)
    )
    eval_devices = [device for device in seen if holdout[device] - seen[device]]
    hits = sum(
        bool(recommendations[device] & holdout[device]) for device in eval_devices
    )
    baseline_hits = sum(
        not holdout[device].isdisjoint(
            islice((p for p in ranking if p not in seen[device]), 10)
        )
        for device in eval_devices
    )
    assert hits >= 1.1 * baseline_hits
    expected = (
        len(eval_devices),
        hits / len(eval_devices),
        baseline_hits / len(eval_devices),
    )
    assert tuple(read_quality_metrics(spark, folder)) == pytest.approx(expected)


def test_recommendations_pad_short_lists_and_ignore_events_after_cutoff(
    spark, awkward_data, with_other_future
):
    recommendations_df = jobs.product_recommendations(spark, awkward_data)
    validate_recommendations(
        recommendations_df, get_seen_before_and_after_cutoff(awkward_data)[0]
    )
    perturbed_df = jobs.product_recommendations(spark, with_other_future(CUTOFF))
    assert_rows_equal(perturbed_df, to_sorted_tuples(recommendations_df))


def test_recommendations_learn_co_views_regardless_of_distance(spark, data_of):
    # Synthetic visits: products a and b are always co-viewed, but twenty views apart.
    visits = {
        f"d{n}": ["a", *(f"only-{n}-{k}" for k in range(20)), "b"] for n in range(12)
    }
    visits |= {f"crowd{n}": [f"popular-{k}" for k in range(15)] for n in range(14)}
    events = [
        made_up.make_event(
            device_id=device,
            product_id=product,
            time_stamp=made_up.START_EPOCH_SECONDS + 60 * i,
        )
        for device, products in (visits | {"new": ["a"]}).items()
        for i, product in enumerate(products)
    ]
    recommendations_df = jobs.product_recommendations(
        spark, data_of(behavior_docs=made_up.documents(events))
    )
    assert (
        recommendations_df.where("device_id = 'new' AND place = 1").first().product_id
        == "b"
    )


def validate_segments(segments_df, data_dir):
    event_types = (
        "view_product_detail",
        "select_product_option",
        "add_to_cart",
        "purchase",
    )
    count_exprs = ", ".join(
        f"count(*) FILTER (collection = '{event_type}')" for event_type in event_types
    )
    expected_sql = f"SELECT device_id, max(session_no), {count_exprs} FROM ({build_sql('session_events')})"
    assert_rows_equal(
        segments_df.drop("segment"),
        to_sorted_tuples(run_sql(data_dir, expected_sql + " GROUP BY 1")),
    )
    devices_pdf = segments_df.toPandas()
    assert (devices_pdf.groupby(list(COUNT_COLUMNS)).segment.nunique() == 1).all()
    assert devices_pdf.segment.between(0, 4).all()
    return devices_pdf


def test_segments_have_low_within_cluster_variance(spark, large_shop_data, folder):
    segments_df = jobs.visitor_segments(spark, large_shop_data, folder)
    devices_pdf = validate_segments(segments_df, large_shop_data)
    features = np.log1p(devices_pdf[list(COUNT_COLUMNS)].to_numpy())
    labels = devices_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * total_sum_of_squares
    stored_segments = sorted(read_stored_table(spark, folder, "segments").collect())
    assert np.allclose([row.centre for row in stored_segments], centroids)
    assert [row.devices for row in stored_segments] == np.bincount(labels).tolist()


def test_segments_handle_edge_cases_and_few_devices(spark, awkward_data, data_of):
    events = [made_up.make_event(device_id=device) for device in "abbc"]
    for data_dir in (awkward_data, data_of(behavior_docs=made_up.documents(events))):
        validate_segments(jobs.visitor_segments(spark, data_dir), data_dir)


def validate_forecast(forecast_df, data_dir):
    views_sql = f"""
        SELECT store_id, time_stamp // 3600 * 3600 AS hour FROM behavior_docs
        WHERE collection = 'view_product_detail' AND store_id IS NOT NULL
          AND time_stamp >= {FIRST_HOUR}
    """
    hourly_views = Counter(to_sorted_tuples(run_sql(data_dir, views_sql)))
    training_views = Counter(
        store for store, hour in hourly_views.elements() if hour < FORECAST_START
    )
    hours = range(FORECAST_START, FORECAST_START + 168 * 3600, 3600)
    assert_rows_equal(
        forecast_df.selectExpr("store_id", "unix_seconds(hour_start)", "actual"),
        [
            (store, hour, hourly_views[store, hour])
            for store in training_views
            for hour in hours
        ],
    )
    forecast_pdf = forecast_df.drop("hour_start").toPandas()
    assert (np.isfinite(forecast_pdf.forecast) & (forecast_pdf.forecast >= 0)).all()
    return forecast_pdf.assign(flat=forecast_pdf.store_id.map(training_views) / 1176)


def test_forecast_outperforms_mean_baseline(spark, large_shop_data, folder):
    pdf = validate_forecast(
        jobs.traffic_forecast(spark, large_shop_data, folder), large_shop_data
    )
    model_sse, baseline_sse = (
        ((pdf.actual - pdf[column]) ** 2).sum() for column in ("forecast", "flat")
    )
    assert model_sse <= 0.95 * baseline_sse
    assert read_quality_metrics(spark, folder).error_ratio == pytest.approx(
        model_sse / baseline_sse
    )


def test_forecast_ignores_events_in_forecast_week(
    spark, awkward_data, with_other_future
):
    forecast_df = jobs.traffic_forecast(spark, awkward_data)
    validate_forecast(forecast_df, awkward_data)
    perturbed_df = jobs.traffic_forecast(spark, with_other_future(FORECAST_START))
    assert_rows_equal(
        perturbed_df.drop("actual"), to_sorted_tuples(forecast_df.drop("actual"))
    )
