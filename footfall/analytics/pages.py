"""Navigation graph analytics, with pages as nodes and visitor transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import with_pushdown_barrier
from footfall.functions.urls import (
    is_home_page,
    is_http_url,
    strip_query_and_fragment,
    raw_host,
)
from footfall.operators.propagation import page_rank, compute_shortest_depths
from footfall.sources.workspace import materialize


def page_transitions(documents: DataFrame) -> DataFrame:
    """Build edges between distinct pages on the same host, weighted by transition count."""
    referrer_url = F.col("referrer_url")
    current_url = F.col("current_url")
    source, target = F.col("source"), F.col("target")
    return (
        documents.filter(is_http_url(referrer_url) & is_http_url(current_url))
        .select(
            with_pushdown_barrier(
                strip_query_and_fragment(referrer_url).alias("source"),
                strip_query_and_fragment(current_url).alias("target"),
            )
        )
        .filter((source != target) & (raw_host(source) == raw_host(target)))
        .groupBy(source, target)
        .agg(F.count("*").alias("weight"))
    )


def compute_pagerank(
    documents: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's weighted PageRank and inbound transition count."""
    ranks = page_rank(materialize(page_transitions(documents)), iterations, damping)
    return ranks.withColumnsRenamed({"node": "page", "weight_in": "moves_in"})


def click_depths(documents: DataFrame) -> DataFrame:
    """Return each page's minimum observed click depth from a home page, or null if unreachable."""
    depths = compute_shortest_depths(
        materialize(page_transitions(documents)), is_home_page(F.col("node"))
    )
    return depths.withColumnRenamed("node", "page")
