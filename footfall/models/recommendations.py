"""Recommend popular products from the clusters that a device has viewed.

Clusters are found by label propagation on the bipartite device-product graph (Barber and Clark,
Physical Review E 2009), which uses every view and scales linearly. A product's score is its
expected view count if each of the device's views were followed by one more from the same cluster,
plus a few more drawn from the global popularity distribution.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audiences import filter_human_events, is_product_view
from footfall.functions.clock import epoch_seconds
from footfall.operators.joins import join_summary, lookup, with_group_aggregates
from footfall.operators.ordered import (
    CHUNK,
    chunk_by_range,
    running_sum,
    top_n_per_group,
)
from footfall.sources.workspace import materialize

NUM_RECOMMENDATIONS = 10
PROPAGATION_STEPS = 3

# Global popularity prior: each device gets SHOP_VIEWS pseudo-views of a cluster of all products.
WHOLE_SHOP = ""
SHOP_VIEWS = 2
# Added to a cluster's view count so that products in small clusters do not get inflated scores.
SHRINKAGE = 50

_VIEW_KEYS = ("device_id", "product_id")


def get_first_views(documents_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each non-bot device's first view per product, flagged ``training`` before cutoff."""
    return (
        filter_human_events(documents_df)
        .filter(is_product_view())
        .groupBy(*_VIEW_KEYS)
        .agg(F.min("time_stamp").alias("time_stamp"))
        .withColumn("training", F.col("time_stamp") < epoch_seconds(cutoff))
    )


def cluster_products(
    views_df: DataFrame, num_iterations: int = PROPAGATION_STEPS
) -> DataFrame:
    """Assign a ``cluster`` to each product that was co-viewed with another product.

    In each iteration, every device takes the cluster label most overrepresented among its
    neighbours given the cluster's size, and then every product does the same.
    """
    coviews_df = with_group_aggregates(
        views_df.select(*_VIEW_KEYS), ["device_id"], device_views=F.count("*")
    )
    coviews_df = coviews_df.filter("device_views > 1")
    edges_df = materialize(
        with_group_aggregates(coviews_df, ["product_id"], product_views=F.count("*"))
    )
    num_edges = max(edges_df.count(), 1)

    def assign_clusters(node_type: str, votes_df: DataFrame) -> DataFrame:
        counts_df = votes_df.groupBy(
            f"{node_type}_id", f"{node_type}_views", "cluster"
        ).count()
        counts_df = with_group_aggregates(counts_df, ["cluster"], volume=F.sum("count"))
        modularity_gain = F.col("count") - F.col(f"{node_type}_views") * (
            F.col("volume") / num_edges
        )
        # Round so that the cluster hash breaks near-ties and neighbours converge on one label.
        best_cluster = F.max_by(
            "cluster", F.struct(F.round(modularity_gain, 0), F.xxhash64("cluster"))
        )
        return materialize(
            counts_df.groupBy(f"{node_type}_id").agg(best_cluster.alias("cluster"))
        )

    clusters_df = edges_df.select(
        "product_id", F.col("product_id").alias("cluster")
    ).distinct()
    for _ in range(num_iterations):
        device_clusters_df = assign_clusters(
            "device", lookup(edges_df, clusters_df, ["product_id"], "inner")
        )
        clusters_df = assign_clusters(
            "product", join_summary(edges_df, device_clusters_df, ["device_id"])
        )
    return clusters_df


def popularity(views_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Compute each product's ``rank`` and view ``share``, within its ``cluster`` and globally.

    Ties are broken by ascending product id.
    """
    view_counts_df = views_df.groupBy("product_id").count()
    members_df = view_counts_df.join(clusters_df, "product_id").union(
        view_counts_df.select("*", F.lit(WHOLE_SHOP))
    )
    order_by = [F.desc("count"), "product_id"]
    members_df = chunk_by_range(members_df, ["cluster", *order_by])
    ranked_df = running_sum(members_df, "rank", F.lit(1), order_by, ["cluster"]).drop(
        CHUNK
    )
    share = F.col("count") / (F.col("volume") + SHRINKAGE)
    ranked_df = with_group_aggregates(ranked_df, ["cluster"], volume=F.sum("count"))
    return ranked_df.select("cluster", "rank", "product_id", share.alias("share"))


def recommend_products(
    views_df: DataFrame, ranks_df: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_n`` unseen products for each device, using the clusters in ``ranks_df``.

    Each of a device's clusters supplies enough top-ranked candidates to fill the list after seen
    products are excluded. No lower-ranked product can score higher, so the result is exact.
    """
    is_global_cluster = F.col("cluster") == WHOLE_SHOP
    weight = F.when(is_global_cluster, 0).otherwise(F.col("count"))
    candidates_df = (
        lookup(
            views_df.select(*_VIEW_KEYS),
            ranks_df.select("product_id", "cluster"),
            ["product_id"],
            "inner",
        )
        .groupBy("device_id", "cluster")
        .count()
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("count") + top_n)))
        .transform(lookup, ranks_df, ["cluster", "rank"], "inner")
        .select(*_VIEW_KEYS, (weight * F.col("share")).alias("score"))
    )
    # Union in seen products with a null score, which flags them for removal in the same shuffle.
    unseen_df = (
        candidates_df.unionByName(
            views_df.select(*_VIEW_KEYS), allowMissingColumns=True
        )
        .groupBy(*_VIEW_KEYS)
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("seen"),
        )
        .filter(~F.col("seen"))
        .transform(
            lookup,
            ranks_df.filter(is_global_cluster).select("product_id", "share"),
            ["product_id"],
        )
        .withColumn("score", F.col("score") + SHOP_VIEWS * F.col("share"))
    )
    recommendations_df = top_n_per_group(
        unseen_df, ["device_id"], [F.desc("score"), "product_id"], top_n
    )
    return recommendations_df.select("device_id", "place", "product_id", "score")


def compute_hit_rates(
    views_df: DataFrame, ranks_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Return one row with the holdout hit rates of the model and of a popularity baseline.

    Only devices with both training views and a later view of a new product are evaluated.
    """
    holdout_df = views_df.filter(~F.col("training")).select(*_VIEW_KEYS)
    history_df = views_df.filter("training").join(holdout_df, "device_id", "left_semi")
    baseline_df = recommend_products(
        history_df, ranks_df.filter(F.col("cluster") == WHOLE_SHOP)
    )
    predictions = {"model": recommendations_df, "popular": baseline_df}
    outcomes_df = history_df.select("device_id", F.lit("tested").alias("outcome"))
    for name, predictions_df in predictions.items():
        hits_df = predictions_df.join(holdout_df, list(_VIEW_KEYS), "left_semi")
        outcomes_df = outcomes_df.union(hits_df.select("device_id", F.lit(name)))
    counts = {
        name: F.count_if(F.col("outcome") == name) for name in ("tested", *predictions)
    }
    return outcomes_df.distinct().agg(
        counts["tested"].alias("tested_devices"),
        *(
            F.try_divide(counts[name], counts["tested"]).alias(f"{name}_hit_rate")
            for name in predictions
        ),
    )
