"""Segment devices by behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.sessions import (
    CART,
    PURCHASE,
    SELECT,
    VIEW,
    count_matching,
    is_event_type,
    sessionize,
    filter_trackable_events,
)
from footfall.session import run_concurrently
from footfall.sources.workspace import materialize

NUM_SEGMENTS = 5
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 100

EVENT_COUNTS = {
    "views": VIEW,
    "selections": SELECT,
    "carts": CART,
    "purchases": PURCHASE,
}
COUNT_COLUMNS = ("sessions", *EVENT_COUNTS)


def aggregate_device_activity(documents_df: DataFrame) -> DataFrame:
    """Compute the :data:`COUNT_COLUMNS` for each device."""
    count_aggs = {
        name: count_matching(is_event_type(event_type))
        for name, event_type in EVENT_COUNTS.items()
    }
    return (
        sessionize(filter_trackable_events(documents_df), **count_aggs)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(name).alias(name) for name in count_aggs)
        )
    )


def assign_segments(
    activity_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed counts.

    Devices with identical counts are aggregated into one weighted point, so iterations stay cheap
    at any device count. This makes it affordable to try several seeds and keep the lowest-cost fit.
    """
    points_df = materialize(activity_df.groupBy(*COUNT_COLUMNS).count())
    num_points = points_df.count()
    if num_points < 2:
        return activity_df.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=min(num_segments, num_points),
            seed=seed,
            maxIter=MAX_ITERATIONS,
            weightCol="count",
            predictionCol="segment",
            solver="row",
        ).fit(_with_features(points_df))

    models = run_concurrently(
        activity_df.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(activity_df)).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's device count and centroid, in :data:`COUNT_COLUMNS` order."""
    centroid = F.array(*(F.avg(F.log1p(name)) for name in COUNT_COLUMNS))
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("devices"), centroid.alias("centre")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )
