"""Connected components of an edge table with the columns ``source`` and ``target``.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs
at most one iteration. A node's neighbours are never collected into a list.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_salted
from footfall.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, an arbitrary member's id.

    Each iteration contracts every node into its lowest-ranked neighbour or itself. Ranking by id
    resolves star graphs immediately. Once that no longer halves the edge count, nodes are ranked by
    a hash reseeded per iteration (Bögeholz, Brand and Todor, ICDE 2020), so even a long chain
    converges in a logarithmic number of iterations.
    """
    mappings, rank_by_id = [], True
    edges = materialize(_normalize_edges(edges))
    edge_count = edges.count()
    while edge_count:
        mappings.append(
            materialize(
                _lowest_neighbours(edges, seed=None if rank_by_id else len(mappings))
            )
        )
        edges = materialize(_normalize_edges(_relabel_edges(edges, mappings[-1])))
        previous_count = edge_count
        edge_count = edges.count()
        rank_by_id = rank_by_id and edge_count <= previous_count // 2
    if not mappings:
        return edges.toDF("node", "component")
    reversed_mappings = [mapping.drop("edges") for mapping in reversed(mappings)]
    return reduce(
        lambda later, earlier: _compose_component_mappings(earlier, later),
        reversed_mappings,
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("name"))

    return (
        edges.select(
            F.least(build_sort_key("source"), build_sort_key("target")).alias("lower"),
            F.explode(F.array("source", "target")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("lower")["name"].alias("component"), F.count("*").alias("edges"))
    )


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components, salting high-degree nodes."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        endpoint_labels = names.withColumnRenamed("node", endpoint)
        joined = join_salted(
            edges, endpoint_labels, [endpoint], other_endpoint, size="edges"
        )
        edges = joined.select(F.col("component").alias(endpoint), other_endpoint)
    return edges


def _compose_component_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    joined = join_salted(
        earlier, later.toDF("component", "final"), ["component"], "node", "left"
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))
