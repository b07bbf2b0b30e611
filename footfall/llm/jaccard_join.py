"""Exact Jaccard self-join on word shingles using universe partitioning (Deng et al. 2015).

1. Deduplicate: group documents with identical shingle sets into one equivalence class, so
   duplicates add no further cost.
2. Prefilter: keep only the classes that share enough segments with others to possibly match.
3. Index and probe: index the candidates by their segments and by each segment with one shingle
   deleted. A set that may differ in ``h`` shingles needs ``h + 1`` probes, and each segment
   provides two: an exact match, then a match that differs by one shingle. Each set uses its
   cheapest probes, which avoids the hot keys caused by boilerplate.
4. Verify: compare sets that collide in the index exactly, in tiles of bounded size. Each tile
   returns link counts and a spanning forest, so the pairs of a large group are never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import Steps, filter_with_doc_id, split_by_ids, select_texts
from footfall.llm.segments import Partitioning, ShingleSets, sharing_owners
from footfall.llm.vectors import ranges, runs
from footfall.llm.words import rebatch_by_bytes
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_salted
from footfall.session import core_count, collect_scalar

SIGNATURES_PER_TASK = 2_000_000
SETS_PER_BLOCK = 500
SHINGLES_PER_BLOCK = 500_000

_DIGEST_COLUMNS = ["key", "check"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the component.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. A text shorter than
    ``shingle_words`` forms a single shingle. Null or blank texts have no shingles and no links.
    Duplicate rows are preserved and linked like any other exact duplicates. Texts are not
    truncated. Rows without a ``doc_id`` and extra columns are ignored. Empty input returns no rows.

    Texts linked to their group's anchor (its most representative text) are compared only with that
    anchor. ``count_links`` adds ``n_links``, the number of other rows linked to each row. In that
    mode, only texts within half the allowed distance of the anchor skip comparison with each other,
    since they are guaranteed to be linked; the rest of the group is compared tile by tile.
    """
    texts = select_texts(documents)
    scheme = Partitioning(shingle_words, threshold)
    with Steps(documents.sparkSession) as steps:
        members = steps.store(_summarize_shingle_sets(texts, scheme))
        classes = steps.store(
            members.groupBy(*members.drop("doc_id").columns)
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = steps.store(_filter_candidate_classes(texts, classes, scheme))
        sets = steps.store(_build_shingle_sets(texts, candidates, scheme))
        collisions = _find_bucket_collisions(steps, sets, scheme)
        anchor_threshold = (1 + threshold) / 2 if count_links else threshold
        clusters = _cluster_by_anchor(steps, collisions, sets, anchor_threshold)
        anchor_edges = clusters.filter("settled").select(
            "node", "anchor", "other_copies"
        )
        tiles = _assign_tiles(steps, collisions, clusters)
        forest = steps.store(
            _verify_candidates(tiles, sets, scheme).union(anchor_edges)
        )
        groups = _label_components(steps, members, classes, forest)
        return steps.keep(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the lowest ``doc_id``."""
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    doc_status = groups.groupBy("doc_id").agg(is_canonical, F.count("*").alias("rows"))
    with Steps(documents.sparkSession) as steps:
        affected_ids = steps.keep(doc_status.filter("NOT stays OR rows > 1"))
    affected, unaffected = split_by_ids(filter_with_doc_id(documents), affected_ids)
    dropped_ids = affected_ids.filter("NOT stays")
    canonical = affected.join(
        dropped_ids, affected["doc_id"] == dropped_ids["doc_id"], "left_anti"
    )
    return unaffected.union(canonical.dropDuplicates(["doc_id", "text"]))


def _summarize_shingle_sets(texts: DataFrame, scheme: Partitioning) -> DataFrame:
    """Compute each row's digest, size and required number of shared non-empty segments per band."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
            columns = dict(zip(_DIGEST_COLUMNS, sets.digests(), strict=True))
            columns |= {"size": sets.sizes, "segments": np.zeros(len(batch), np.int64)}
            for is_own_band, band in scheme.cut(sets):
                segments = band.signatures()
                n_empty = np.bincount(
                    segments.owners[segments.sizes == 0], minlength=len(band.rows)
                )
                min_shared = np.full(len(batch), np.iinfo(np.int64).max)
                min_shared[band.rows] = band.slack - n_empty
                columns["needed_own" if is_own_band else "needed_lower"] = min_shared
                columns["segments"][band.rows] += band.counts
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    names = [
        "doc_id",
        *_DIGEST_COLUMNS,
        "size",
        "segments",
        "needed_own",
        "needed_lower",
    ]
    return texts.mapInArrow(
        summarize_batches, ", ".join(f"`{name}` long" for name in names)
    )


def _filter_candidate_classes(
    texts: DataFrame, classes: DataFrame, scheme: Partitioning
) -> DataFrame:
    """Keep the classes that share enough segments with other classes to possibly be linked."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
            keys, unique_rows = np.unique(sets.digests()[0], return_index=True)
            for is_own_band, band in scheme.cut(sets.take(unique_rows)):
                segments = band.signatures()
                non_empty = np.flatnonzero(segments.sizes)
                non_empty = non_empty[np.argsort(segments.sums[non_empty])]
                signatures = _salt_hot_keys(
                    segments.sums[non_empty].view(np.int64), keys.sum()
                )
                owners = keys[band.rows[segments.owners[non_empty]]] | is_own_band
                yield pa.record_batch({"signature": signatures, "owner": owners})

    n_postings = (
        collect_scalar(classes, F.sum(F.col("segments") * F.col("copies"))) or 0
    )
    n_partitions = max(
        core_count(texts.sparkSession), n_postings // SIGNATURES_PER_TASK + 1
    )
    in_own_band = F.col("owner").bitwiseAND(1) == 1
    shared_counts = (
        texts.mapInArrow(emit_postings, "signature long, owner long")
        .repartition(n_partitions, "signature")
        .sortWithinPartitions("signature")
        .mapInArrow(sharing_owners, "owner long")
        .groupBy(F.col("owner").bitwiseAND(-2).alias("key"))
        .agg(
            F.count_if(in_own_band).alias("own"),
            F.count_if(~in_own_band).alias("lower"),
        )
    )
    return (
        classes.join(shared_counts, "key", "left")
        .filter("nvl(own, 0) >= needed_own OR nvl(lower, 0) >= needed_lower")
        .select(F.col("first_id").alias("doc_id"), "key", "node", "copies")
    )


def _salt_hot_keys(signatures: np.ndarray, salt: np.int64) -> np.ndarray:
    """Salt sorted signatures in place, leaving at most three of each to match across tasks.

    The rest are already known to be shared. They get the same salt, so they still match each other.
    """
    starts, lengths = runs(signatures)
    signatures[ranges(starts + 2, np.where(lengths > 3, lengths - 2, 0))] ^= salt
    return signatures


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, scheme: Partitioning
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
            rows = batch.select(["node", "copies"]).append_column(
                "size", pa.array(sets.sizes)
            )
            matches_class_key = sets.digests()[0] == batch["key"].to_numpy()
            yield rows.append_column("shingles", sets.to_column()).filter(
                matches_class_key
            )

    schema = "node long, copies long, size long, shingles array<long>"
    candidate_texts = split_by_ids(texts, candidates)[0].join(candidates, "doc_id")
    return candidate_texts.mapInArrow(shingle_batches, schema).dropDuplicates(["node"])


def _build_signatures(sets: DataFrame, scheme: Partitioning, whole: bool) -> DataFrame:
    """Build signatures for full segments if ``whole``, else for their one-shingle deletions."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column="shingles"):
            for is_own_band, band in scheme.cut(
                ShingleSets.of_column(batch["shingles"])
            ):
                segments = band.signatures()
                indices = np.arange(len(segments.sums)) if whole else segments.homes
                signatures = (
                    segments.sums
                    if whole
                    else segments.sums[indices] - band.sets.hashes
                )
                yield pa.record_batch(
                    {
                        "signature": signatures.view(np.int64),
                        "node": batch["node"].to_numpy()[
                            band.rows[segments.owners[indices]]
                        ],
                        "indexed": np.full(len(indices), is_own_band),
                        "segment": segments.numbers[indices].astype(np.int32),
                        "spare": band.spare[segments.owners[indices]].astype(np.int32),
                    }
                )

    schema = "signature long, node long, indexed boolean, segment int, spare int"
    return sets.mapInArrow(emit_signatures, schema).withColumn("whole", F.lit(whole))


def _find_bucket_collisions(
    steps: Steps, sets: DataFrame, scheme: Partitioning
) -> DataFrame:
    """Return the probe-side and index-side nodes of each ``bucket`` where distinct sets collide."""
    whole_signatures = _build_signatures(sets, scheme, whole=True)
    deletion_signatures = _build_signatures(sets, scheme, whole=False).join(
        whole_signatures.select("signature").distinct(), "signature", "left_semi"
    )
    entries = steps.store(whole_signatures.unionByName(deletion_signatures))
    posting_counts = steps.store(
        entries.groupBy("signature")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("indexed") & F.col("whole")).alias("wholes"),
            F.count_if(F.col("indexed") & ~F.col("whole")).alias("deletions"),
        )
        .filter("entries > 1")
    )
    shared_entries = join_salted(
        entries, posting_counts, ["signature"], "node", size="entries"
    )
    assignments = steps.store(_allocate_probes(shared_entries))
    steps.release(entries, posting_counts)
    buckets = steps.store(
        assignments.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.count_if("probes").alias("probers"),
            (F.min("node") < F.max("node")).alias("is_mixed"),
            F.max_by("node", "pull").alias("anchor"),
            F.max("pull").alias("pull"),
        )
        .filter("is_mixed AND 0 < probers AND probers < members")
        .drop("probers", "is_mixed")
    )
    collisions = join_salted(
        assignments.drop("pull"), buckets, ["bucket"], "node", size="members"
    )
    collisions = steps.store(collisions)
    steps.release(assignments, buckets)
    return collisions


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Assign each set to its index buckets and to the buckets of its cheapest probes.

    A probe's cost is the length of the posting lists it reads. A segment's second probe never ranks
    before its first, and segments absent from ``entries`` have zero cost. ``pull`` is the anchor
    score: it is high for sets with widely shared segments, such as the original of many
    near-duplicates.
    """
    whole = F.col("whole")
    distance = F.col("distance")
    entry = F.col("entry")
    exact_cost = F.sum(
        F.when(whole, F.col("wholes") - F.col("indexed").cast("int")).otherwise(0)
    )
    near_cost = F.sum(F.when(whole, F.col("deletions")).otherwise(F.col("wholes")))
    band_window = Window.partitionBy("node", "indexed")
    by_cost_desc = band_window.orderBy(F.desc("cost"), F.desc(distance), "segment")
    score = (
        F.sum(F.when(distance == 0, F.col("cost"))).over(band_window)
        + F.xxhash64("node") / 2.0**64
    )
    targets_whole = (distance == 0) | ~entry["whole"]
    is_probe = F.col("chosen") & (entry["whole"] | (distance == 1))
    is_indexed = F.col("indexed") & (distance == 0)
    join_sides = F.array(
        F.when(
            is_probe,
            F.struct(targets_whole.alias("wholes"), F.lit(True).alias("probes")),
        ),
        F.when(
            is_indexed,
            F.struct(entry["whole"].alias("wholes"), F.lit(False).alias("probes")),
        ),
    )
    return (
        entries.repartition("node")
        .groupBy("node", "indexed", "segment", "spare")
        .agg(
            F.array(exact_cost, F.greatest(exact_cost, near_cost)).alias("costs"),
            F.collect_list(F.struct("signature", whole)).alias("entries"),
        )
        .select("*", F.posexplode("costs").alias("distance", "cost"))
        .withColumns(
            {
                "chosen": F.row_number().over(by_cost_desc) > F.col("spare"),
                "pull": score,
            }
        )
        .select(
            "node",
            "indexed",
            distance,
            "chosen",
            "pull",
            F.explode("entries").alias("entry"),
        )
        .select("node", "pull", "entry.signature", F.inline(join_sides))
        .filter(F.col("probes").isNotNull())
        .select(
            "node", "pull", "probes", F.xxhash64("signature", "wholes").alias("bucket")
        )
    )


def _cluster_by_anchor(
    steps: Steps, collisions: DataFrame, sets: DataFrame, anchor_threshold: float
) -> DataFrame:
    """Cluster sets by anchor and split each cluster into blocks of bounded size.

    A set's ``anchor`` is the most representative set in its buckets. Sets whose similarity to the
    anchor exceeds ``anchor_threshold`` are marked ``settled`` and form a separate cluster.
    ``other_copies`` is the number of documents in the cluster's other sets.
    """
    anchors = steps.store(
        collisions.groupBy("node").agg(F.max_by("anchor", "pull").alias("anchor"))
    )
    anchor_counts = steps.store(anchors.groupBy("anchor").count())
    anchor_sets = sets.select(
        F.col("node").alias("anchor"), F.col("shingles").alias("centre")
    )
    with_anchor = join_salted(
        sets.join(anchors, "node"),
        anchor_sets.join(anchor_counts, "anchor"),
        ["anchor"],
        "node",
        size="count",
        rows_per_salt=SETS_PER_BLOCK,
    )
    union_size = F.size(F.array_union("shingles", "centre"))
    near_anchor = (
        F.col("size") + F.size("centre") - union_size
    ) / union_size > anchor_threshold
    clustered = with_anchor.select(
        "node", "anchor", "size", "copies", near_anchor.alias("settled")
    )
    clustered = steps.store(clustered).withColumn(
        "cluster", F.expr("2 * anchor + int(settled)")
    )

    n_sets = F.count("*")
    blocks_needed = F.greatest(
        n_sets / SETS_PER_BLOCK, F.sum("size") / SHINGLES_PER_BLOCK
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        n_sets.alias("sets"),
        F.sum("copies").alias("all_copies"),
        F.least(F.ceil(blocks_needed), n_sets).alias("blocks"),
    )
    return steps.store(
        join_salted(clustered, cluster_stats, ["cluster"], "node", size="sets")
        .withColumn(
            "block", F.xxhash64("cluster", F.pmod(F.xxhash64("node"), "blocks"))
        )
        .withColumn("other_copies", F.col("all_copies") - F.col("copies"))
    )


def _assign_tiles(
    steps: Steps, collisions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Assign each set to the tiles that pair its block with every block of a colliding cluster.

    ``settled`` sets skip their own cluster because they are already connected through the anchor.
    """
    bucket_clusters = steps.store(
        collisions.join(clusters, "node")
        .groupBy(
            "bucket",
            (~F.col("probes")).alias("probes"),
            F.col("cluster").alias("other"),
        )
        .agg(F.max("blocks").alias("other_blocks"))
    )
    block_index = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    other_block = F.xxhash64("other", "part")
    return (
        join_salted(collisions, bucket_clusters, ["bucket", "probes"], "node")
        .select("node", "other", "other_blocks")
        .distinct()
        .join(clusters, "node")
        .filter("NOT settled OR other != cluster")
        .withColumn("part", block_index)
        .select(
            "node",
            "block",
            F.least("block", other_block).alias("low"),
            F.greatest("block", other_block).alias("high"),
        )
    )


def _verify_candidates(
    tiles: DataFrame, sets: DataFrame, scheme: Partitioning
) -> DataFrame:
    """Return each linked ``node`` per tile with its component ``root`` and linked document count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        adjacency = scheme.links(
            ShingleSets.of_column(tile["shingles"].combine_chunks())
        )
        if tile["low"][0] != tile["high"][0]:
            adjacency &= np.not_equal.outer(blocks, blocks)
        n_links = adjacency @ tile["copies"].to_numpy()
        roots = nodes[_component_roots(adjacency)]
        return pa.table({"node": nodes, "root": roots, "links": n_links}).filter(
            n_links > 0
        )

    sets_by_tile = tiles.join(sets, "node").groupBy("low", "high")
    return sets_by_tile.applyInArrow(verify_tile, "node long, root long, links long")


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    sources, targets = np.nonzero(adjacency)
    roots = np.arange(len(adjacency))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        roots = roots[roots]
    return roots


def _label_components(
    steps: Steps, members: DataFrame, classes: DataFrame, forest: DataFrame
) -> DataFrame:
    edges = forest.select(F.col("node").alias("source"), F.col("root").alias("target"))
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    classes = steps.store(
        classes.select(*_DIGEST_COLUMNS, "node", "first_id", "copies")
        .join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_id = F.min("first_id")
    doc_id = F.col("doc_id")
    has_words = F.col("size") > 0
    labels = classes.groupBy("component").agg(
        min_id.alias("name"), F.count("*").alias("sets")
    )
    classes = join_salted(classes, labels, ["component"], "key", size="sets")
    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    return join_salted(members, classes, _DIGEST_COLUMNS, doc_id).select(
        doc_id,
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("name")).otherwise(doc_id).alias("component_id"),
        F.when(has_words, n_links).otherwise(0).alias("n_links"),
    )
