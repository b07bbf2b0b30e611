"""Iterative message-passing graph algorithms: PageRank and shortest paths.

Nodes get numeric ids, and the links are partitioned once and cached, so each iteration moves only
the node values. These are checkpointed to shared storage every few iterations, which truncates the
lineage and limits recomputation after an executor failure.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_salted
from footfall.session import cached
from footfall.sizing import get_broadcast_threshold, repartition_by_keys
from footfall.sources.workspace import materialize

# To limit skew, nodes with more outgoing links have them salted into buckets ("pieces").
LINKS_PER_PIECE = 50_000
CHECKPOINT_INTERVAL = 7

_BYTES_PER_VALUE = 40
_POOL_ID = -1


def compute_shortest_depths(edges: DataFrame, is_start: Column) -> DataFrame:
    """Return each ``node`` with its ``depth``: the fewest hops from a node matching ``is_start``.

    The depth is null for unreachable nodes. ``edges`` must hold distinct ``source`` and ``target``
    pairs with a ``weight``. This is a breadth-first search: only the frontier is expanded, so each
    edge is traversed once.
    """
    nodes = materialize(_index_nodes(edges))
    depth = F.col("depth")
    visited = frontier = nodes.filter(is_start).select(
        "id", "pieces", F.lit(0).alias("depth")
    )
    with _message_sender(
        materialize(_build_links(_build_edge_triplets(edges, nodes))), nodes.count()
    ) as send:
        for level in count(1):
            if frontier.isEmpty():
                break
            messages = send(frontier).select("id", "pieces", depth + 1)
            min_depths = visited.union(messages).groupBy("id", "pieces").min("depth")
            visited = materialize(min_depths.toDF(*visited.columns))
            frontier = visited.filter(depth == level)
    return nodes.join(visited, "id", "left").select("node", "depth")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and total incoming weight, ``weight_in``.

    ``edges`` must be distinct and have a ``weight``. The teleport mass and the scores of dangling
    nodes are redistributed uniformly. A virtual pool node accumulates that mass one iteration ahead
    and redistributes it, so every iteration needs just one join and one aggregation.
    """
    nodes = materialize(_index_nodes(edges))
    node_count = nodes.count()
    pool = F.struct(
        F.lit(_POOL_ID).alias("id"),
        F.lit(node_count // LINKS_PER_PIECE + 1).alias("pieces"),
    ).cast("struct<id:bigint,pieces:bigint>")
    teleport_prob = F.when(F.col("target.weight_out").isNull(), 1.0).otherwise(
        1.0 - damping
    )
    transition_prob = F.col("weight") / F.col("source.weight_out") * damping
    teleport_edges = nodes.select(pool.alias("source"), F.struct("*").alias("target"))
    links_to_nodes = materialize(
        _build_links(
            _build_edge_triplets(edges, nodes),
            part=transition_prob,
            pooled=teleport_prob,
        ).union(
            _build_links(
                teleport_edges, part=F.lit(1 / max(node_count, 1)), pooled=teleport_prob
            )
        )
    )
    links_to_pool = links_to_nodes.groupBy(
        "id",
        "piece",
        pool["id"].alias("target_id"),
        pool["pieces"].alias("target_pieces"),
    ).agg(F.sum(F.col("part") * F.col("pooled")).alias("part"))

    # All mass starts in the pool, so one extra iteration yields the uniform initial distribution.
    scores = edges.sparkSession.range(0, 1, numPartitions=1).select(
        pool["id"].alias("id"),
        pool["pieces"].alias("pieces"),
        F.lit(1.0).alias("score"),
    )
    new_score = F.sum(F.col("score") * F.col("part")).alias("score")
    with _message_sender(
        links_to_nodes.drop("pooled").unionByName(links_to_pool), node_count
    ) as send:
        for remaining_iterations in reversed(range(iterations + 1)):
            scores = send(scores).groupBy("id", "pieces").agg(new_score)
            if remaining_iterations % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score", "weight_in")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's numeric ``id``, weights, degree and salt bucket count (``pieces``)."""
    is_source = F.col("end") == "source"
    weight = F.col("weight")
    # Sort so that the generated ids are deterministic across task retries.
    return (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(is_source, 0).otherwise(weight)).alias("weight_in"),
            F.sum(F.when(is_source, weight)).alias("weight_out"),
            F.count("*").alias("links"),
            (F.floor(F.count_if(is_source) / LINKS_PER_PIECE) + 1).alias("pieces"),
        )
        .sortWithinPartitions("node")
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_edge_triplets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's ``source`` and ``target`` with a struct of the indexed node's columns."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        node_attrs = nodes.select("node", F.struct("*").alias(endpoint))
        edges = join_salted(
            edges.withColumnRenamed(endpoint, "node"),
            node_attrs,
            ["node"],
            other_endpoint,
            size=f"{endpoint}.links",
        ).drop("node")
    return edges


def _build_links(triplets: DataFrame, **attributes: Column) -> DataFrame:
    """Convert edge triplets to links keyed by source ``id`` and salt bucket (``piece``)."""
    return triplets.select(
        "source.id",
        F.pmod(F.xxhash64("target.id"), "source.pieces").alias("piece"),
        F.col("target.id").alias("target_id"),
        F.col("target.pieces").alias("target_pieces"),
        *(value.alias(name) for name, value in attributes.items()),
    )


@contextmanager
def _message_sender(
    links: DataFrame, node_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends each node's row along its outgoing links, rekeyed by target.

    If all node values fit within the broadcast threshold, links are partitioned by target and an
    iteration needs no shuffle. Otherwise they are partitioned by source id and salt bucket, and the
    values are shuffled to match.
    """
    can_broadcast = node_count * _BYTES_PER_VALUE <= get_broadcast_threshold(
        links.sparkSession
    )
    partition_keys, join_hint = (
        (["target_id"], "broadcast") if can_broadcast else (["id", "piece"], "merge")
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))

    with cached(repartition_by_keys(links, *partition_keys)) as cached_links:

        def send(values: DataFrame) -> DataFrame:
            replicated = values.withColumn("piece", salt_values).hint(join_hint)
            messages = cached_links.join(replicated, ["id", "piece"]).drop(
                "id", "piece", "pieces"
            )
            return messages.withColumnsRenamed(
                {"target_id": "id", "target_pieces": "pieces"}
            )

        # The planner only sees the cache's partitioning once it has been materialized.
        cached_links.count()
        yield send
