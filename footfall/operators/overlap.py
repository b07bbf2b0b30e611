"""Set similarity joins for items that share groups, such as products viewed in the same visits.

Enumerating the pairs in every group is quadratic in the largest group's width (its item count).
The exact join reduces this cost with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006):
an item that must share ``k`` groups with another can defer its ``k - 1`` widest groups, because the
narrowest shared group remains in both prefixes. Candidate pairs are generated from the prefixes,
and deferred groups are probed only for those candidates. Nothing is capped or sampled.

The approximate join allows some false negatives: it finds candidates in wide groups with MinHash
instead of enumerating their pairs.
"""

import logging
import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_salted, join_summary, with_group_aggregates
from footfall.operators.ordered import top_n_per_group
from footfall.session import collect_scalar
from footfall.sources.workspace import materialize

BLOCK_SIZE = 128
MAX_DEFERRED_GROUPS = 32
MINHASHES_PER_BAND = 3

_PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")

log = logging.getLogger(__name__)


def find_overlapping_pairs(
    memberships: DataFrame,
    min_size: int,
    needed: Callable[[Column, Column], Column],
    least_needed: Callable[[Column], Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with ``size_a``, ``size_b`` and a ``shared`` group count.

    ``memberships`` must contain distinct (``item``, ``group``) rows; an item's size is its group
    count. Both items must have at least ``min_size`` groups and share ``needed(size_a, size_b)``.
    ``least_needed(size)`` is a lower bound on that threshold over all of an item's possible pairs.
    """
    members = _prepare_memberships(memberships, min_size)
    min_overlap = needed(F.col("size_a"), F.col("size_b"))
    if members.filter(F.col("width") > block_size).isEmpty():
        pairs = _count_shared_groups(_log_pair_count(members), min_overlap, block_size)
    else:
        deferred = materialize(
            _select_deferred_memberships(members, least_needed, block_size)
        )
        prefixes = _log_pair_count(
            members.join(deferred, ["item", "group"], "left_anti")
        )
        pairs = _add_deferred_counts(
            _count_shared_groups(prefixes, min_overlap, block_size), deferred, members
        )
    return pairs.filter(F.col("shared") >= min_overlap)


def find_similar_pairs(
    memberships: DataFrame,
    min_size: int,
    min_similarity: float,
    false_negative_rate: float = 0.03,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like :func:`find_overlapping_pairs`, but with a Jaccard similarity threshold.

    All counts are exact, and pairs sharing a group of at most ``block_size`` items are never
    missed. A pair sharing only wider groups is missed with probability ``false_negative_rate`` at
    the threshold, far less often above it, and never if both items have identical groups.
    """
    numerator, denominator = Fraction(str(min_similarity)).as_integer_ratio()
    min_overlap = F.ceil(
        (F.col("size_a") + F.col("size_b")) * numerator / (numerator + denominator)
    )
    members = _prepare_memberships(memberships, min_size)
    wide = members.filter(F.col("width") > block_size)
    pairs = _count_shared_groups(
        members.filter(F.col("width") <= block_size), min_overlap, block_size
    )
    if not wide.isEmpty():
        num_bands = math.ceil(
            -math.log(false_negative_rate) / min_similarity**MINHASHES_PER_BAND
        )
        buckets = _build_minhash_buckets(wide, min_similarity, num_bands)
        candidates = _count_shared_groups(buckets, min_overlap, block_size).withColumn(
            "shared", F.lit(0)
        )
        pairs = (
            pairs.union(candidates)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )
        pairs = _add_wide(materialize(pairs), wide)
    return pairs.filter(F.col("shared") >= min_overlap)


def _prepare_memberships(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add item ``size`` and group ``width``, dropping undersized items and singleton groups."""
    with_sizes = with_group_aggregates(memberships, ["item"], size=F.count("*"))
    return _with_group_widths(with_sizes.filter(F.col("size") >= min_size))


def _with_group_widths(members: DataFrame) -> DataFrame:
    return materialize(
        with_group_aggregates(members, ["group"], width=F.count("*")).filter(
            "width > 1"
        )
    )


def _log_pair_count(members: DataFrame) -> DataFrame:
    """Log the number of pairs to enumerate so that an infeasible job can be cancelled early."""
    if log.isEnabledFor(logging.INFO):
        widths = members.groupBy("group").count()
        width = F.col("count").cast("double")
        log.info(
            "Counting %.3g pairs.",
            collect_scalar(widths, F.sum(width * (width - 1) / 2)) or 0,
        )
    return members


def _build_minhash_buckets(
    wide: DataFrame, min_similarity: float, num_bands: int
) -> DataFrame:
    """Assign items to MinHash LSH buckets based on their wide groups.

    Excluding narrow groups can only increase the similarity of items that share none of them.
    """
    minhashes = [
        F.min(F.xxhash64("group", "band", F.lit(seed)))
        for seed in range(MINHASHES_PER_BAND)
    ]
    buckets = (
        with_group_aggregates(wide, ["item"], wide_groups=F.count("*"))
        .filter(F.col("wide_groups") >= F.floor(F.col("size") * min_similarity))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("item", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("group"))
    )
    return _with_group_widths(buckets.drop("band"))


def _add_wide(pairs: DataFrame, wide: DataFrame) -> DataFrame:
    """Add wide groups to ``shared`` by probing the smaller item's groups for the larger item."""
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    groups = wide.select("item", "group")
    smaller_item = F.when(a_is_smaller, F.col("item_a")).otherwise(F.col("item_b"))
    larger_item = F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a"))
    return (
        join_salted(
            pairs.withColumn("item", smaller_item),
            groups,
            ["item"],
            larger_item,
            "left",
        )
        .withColumn("item", larger_item)
        .join(groups.withColumn("found", F.lit(True)), ["item", "group"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("shared") + F.count("found")).alias("shared"))
    )


def _select_deferred_memberships(
    members: DataFrame, least_needed: Callable[[Column], Column], block_size: int
) -> DataFrame:
    """Select memberships to defer, skipping single-block groups, which are cheaper to self-join."""
    wide = members.filter(F.col("width") > block_size)
    ranked = top_n_per_group(
        wide, ["item"], [F.desc("width"), "group"], MAX_DEFERRED_GROUPS
    )
    return ranked.filter(F.col("place") < least_needed(F.col("size"))).select(
        "item", "group"
    )


def _count_shared_groups(
    members: DataFrame, min_overlap: Column, block_size: int
) -> DataFrame:
    """Count shared groups for pairs of items that are large enough to reach ``min_overlap``.

    Each group is split into blocks, and each pair of blocks gets its own join key, so no single
    task processes an entire wide group.
    """
    num_blocks = F.ceil(F.col("width") / block_size)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return members.select(
            "group",
            item_block.alias(f"block_{suffix}"),
            all_blocks.alias(f"block_{other_suffix}"),
            F.col("item").alias(f"item_{suffix}"),
            F.col("size").alias(f"size_{suffix}"),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["group", "block_a", "block_b"])
        .filter(
            (F.col("item_a") < F.col("item_b"))
            & (F.least("size_a", "size_b") >= min_overlap)
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Add deferred groups to ``shared`` by probing each one for the pair's other item."""
    deferred_groups = deferred.groupBy("item").agg(
        F.collect_list("group").alias("groups")
    )
    for suffix in "ab":
        pairs = join_summary(
            pairs,
            deferred_groups.toDF(f"item_{suffix}", f"aside_{suffix}"),
            [f"item_{suffix}"],
            "left",
        ).withColumn(f"aside_{suffix}", F.coalesce(f"aside_{suffix}", F.array()))
    probe_item = F.when(F.array_contains("aside_a", F.col("group")), F.col("item_b"))
    return (
        pairs.withColumn("group", F.explode_outer(F.array_union("aside_a", "aside_b")))
        .select(
            *_PAIR_COLUMNS,
            "shared",
            "group",
            probe_item.otherwise(F.col("item_a")).alias("item"),
        )
        .join(members.select("item", "group", "width"), ["item", "group"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("shared") + F.count("width")).alias("shared"))
    )
