"""Train, store and evaluate models. Each job stores a quality report alongside its output."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import epoch_seconds
from footfall.models import forecast, propensity, recommendations, segments
from footfall.plans.inputs import Inputs
from footfall.sources.tables import store
from footfall.sources.workspace import materialize, new_folder, make_unique_path

TRAINING_CUTOFF = date(2020, 12, 18)

log = logging.getLogger(__name__)


def cart_propensity(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    session_count_cap: int = propensity.SESSION_COUNT_CAP,
    cart_count_cap: int = propensity.CART_COUNT_CAP,
) -> DataFrame:
    """Score each session's add-to-cart propensity from its first event and the device's history.

    Trains and saves a logistic regression model on sessions before ``cutoff``. Returns the later
    sessions with their ``score`` and actual outcome. A device's prior session and cart counts are
    categorical features, capped at ``session_count_cap`` and ``cart_count_cap``.
    """
    folder = folder or new_folder(spark, "cart-propensity")
    documents = Inputs(spark, data_dir).documents
    sessions = materialize(
        propensity.session_features(documents, session_count_cap, cart_count_cap)
    )
    is_training = F.col("start_ts") < epoch_seconds(cutoff)
    model_path = make_unique_path(folder, "model")
    propensity.train(sessions.filter(is_training)).save(model_path)
    scores = propensity.score(
        PipelineModel.load(model_path), sessions.filter(~is_training)
    )
    stored_df = store(scores, folder, "scores")
    _report_model_quality(propensity.quality(stored_df), folder)
    return stored_df


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten unseen products per device, based on views before ``cutoff``.

    Candidates come from the clusters of the device's viewed products and from the most popular
    products overall. The quality report compares the holdout hit rate with a popularity baseline.
    """
    folder = folder or new_folder(spark, "recommendations")
    views = materialize(
        recommendations.get_first_views(Inputs(spark, data_dir).documents, cutoff)
    )
    train_df = views.filter("training")
    clusters = recommendations.cluster_products(train_df)
    ranks = store(recommendations.popularity(train_df, clusters), folder, "popularity")
    stored_df = store(
        recommendations.recommend_products(train_df, ranks), folder, "recommendations"
    )
    _report_model_quality(
        recommendations.compute_hit_rates(views, ranks, stored_df), folder
    )
    return stored_df


def visitor_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster devices into five segments, such as casual visitors and buyers, using k-means.

    Returns each device's session, view, selection, cart and purchase counts with its ``segment``.
    Segment centroids and sizes are stored.
    """
    activity = materialize(
        segments.aggregate_device_activity(Inputs(spark, data_dir).documents)
    )
    segmented_df = segments.assign_segments(activity)
    folder = folder or new_folder(spark, "segments")
    store(segments.describe_segments(segmented_df), folder, "segments")
    return segmented_df


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = date(2020, 11, 6),
    training_weeks: int = 7,
    outlier_cap_factor: float = 2.0,
) -> DataFrame:
    """Forecast hourly product views per store for the week after the training period.

    Returns ``forecast`` and ``actual`` views. The quality report compares the error with a constant
    mean baseline. Daily views are capped at ``outlier_cap_factor`` times the store's daily median
    during training, so that promotional spikes do not carry into the forecast.
    """
    folder = folder or new_folder(spark, "forecast")
    horizon = forecast.Horizon(first_day, training_weeks)
    views = materialize(
        forecast.hourly_views(Inputs(spark, data_dir).documents, horizon)
    )
    predictions = forecast.predict(
        forecast.fit(views, horizon, outlier_cap_factor), views, horizon
    )
    stored_df = store(predictions, folder, "forecasts")
    _report_model_quality(forecast.evaluate_forecast(stored_df), folder)
    return stored_df.drop("flat")


def _report_model_quality(metrics: DataFrame, folder: str) -> None:
    stored_df = store(metrics, folder, "quality")
    if log.isEnabledFor(logging.INFO):
        log.info("Model quality in %s: %s", folder, stored_df.first().asDict())
