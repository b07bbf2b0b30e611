"""Predict add-to-cart propensity at the start of a session."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty, normalize_text
from footfall.functions.urls import clean_host
from footfall.functions.user_agents import os_family
from footfall.operators.ordered import chunk_by_range, running_sum
from footfall.operators.sessions import (
    CART,
    first_of,
    any_matching,
    is_event_type,
    sessionize,
    filter_trackable_events,
)
from footfall.session import create_small_dataframe, collect_scalar
from footfall.sources.workspace import materialize

FEATURES = [
    "landing_kind",
    "recommendations_shown",
    "medium",
    "referrer_host",
    "os_name",
    "signed_in",
    "earlier_sessions",
    "earlier_carts",
]
HASHED_FEATURES = 4_096
SESSION_COUNT_CAP = 3
CART_COUNT_CAP = 2

# L2 penalty in units of sessions: it shrinks the weights of rare values and weakens with more data.
PENALTY_SESSIONS = 10.0


def session_features(
    documents_df: DataFrame,
    session_cap: int = SESSION_COUNT_CAP,
    cart_cap: int = CART_COUNT_CAP,
) -> DataFrame:
    """Return each session with its ``carted`` label and the :data:`FEATURES` known at its start.

    Counts of previous sessions and carts are capped at ``session_cap`` and ``cart_cap``.
    """
    first_event = F.col("first")
    history_window = (
        Window.partitionBy("device_id")
        .orderBy("session_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    landing_event = first_of(
        "collection",
        "show_recommendation",
        "utm_medium",
        "referrer_url",
        os_family(F.col("user_agent")).alias("os_name"),
        is_non_empty(F.col("user_id_db")).alias("signed_in"),
    )
    return sessionize(
        filter_trackable_events(documents_df),
        first=landing_event,
        carted=any_matching(is_event_type(CART)),
    ).select(
        "device_id",
        "session_no",
        "start_ts",
        "carted",
        first_event.collection.alias("landing_kind"),
        first_event.show_recommendation.alias("recommendations_shown"),
        normalize_text(first_event.utm_medium).alias("medium"),
        clean_host(first_event.referrer_url).alias("referrer_host"),
        "first.os_name",
        "first.signed_in",
        F.least(F.col("session_no") - 1, F.lit(session_cap)).alias("earlier_sessions"),
        F.least(F.count_if("carted").over(history_window), F.lit(cart_cap)).alias(
            "earlier_carts"
        ),
    )


def train(sessions_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features.

    Sessions with the same features and label are aggregated into one weighted row, so the cost of
    a solver pass does not grow with traffic. One featureless row per class serves as a prior, which
    keeps the model defined for empty or single-class input.
    """
    prior_df = create_small_dataframe(
        sessions_df.sparkSession,
        [(0.0, 1), (1.0, 1)],
        {"label": "double", "count": "bigint"},
    )
    training_df = materialize(
        sessions_df.groupBy(*FEATURES, F.col("carted").cast("double").alias("label"))
        .count()
        .unionByName(prior_df, allowMissingColumns=True)
    )
    total_weight = collect_scalar(training_df, F.sum("count"))
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PENALTY_SESSIONS / total_weight,
        standardization=False,
        maxIter=50,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score(model: PipelineModel, sessions_df: DataFrame) -> DataFrame:
    """Return each session's label and predicted add-to-cart probability."""
    cart_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(sessions_df).select(
        "device_id", "session_no", "carted", cart_probability.alias("score")
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the session count, cart rate, mean score and exact ROC AUC."""
    positives = F.col("carts")
    negatives = F.col("others")
    score_counts_df = scored_df.groupBy("score").agg(
        F.count_if("carted").alias("carts"),
        F.count_if(~F.col("carted")).alias("others"),
        F.sum("score").alias("scores"),
    )
    return (
        running_sum(
            chunk_by_range(score_counts_df, ["score"]),
            "others_so_far",
            negatives,
            ["score"],
        )
        .withColumn(
            "ranked_right", positives * (F.col("others_so_far") - negatives / 2)
        )
        .agg(
            F.zeroifnull(F.sum(positives + negatives)).alias("sessions"),
            (F.sum(positives) / F.sum(positives + negatives)).alias("cart_rate"),
            (F.sum("scores") / F.sum(positives + negatives)).alias("mean_score"),
            F.try_divide(
                F.sum("ranked_right"), F.sum(positives) * F.sum(negatives * 1.0)
            ).alias("auc"),
        )
    )
