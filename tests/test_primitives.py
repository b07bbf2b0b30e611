"""Test the skew-resistant operators against naive reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from footfall import sizing
from footfall.operators import joins, ordered, overlap
from footfall.operators.joins import (
    flag_members,
    join_salted,
    lookup,
    with_group_aggregates,
)
from footfall.operators.offsets import find_offset_ranges, filter_by_offset_ranges
from footfall.plans.inputs import Inputs
from footfall.session import create_small_dataframe
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.inspecting import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows where a third share one hot key and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 1_000)
    return spark.range(0, 60_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_is_salted_above_broadcast_threshold(spark, settings, skewed, how):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    broadcast_df = lookup(skewed, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    salted_df = lookup(skewed, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" not in get_executed_plan(salted_df)
    assert_rows_equal(salted_df, to_sorted_tuples(broadcast_df))


@pytest.mark.usefixtures("like_a_cluster")
def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = lookup(skewed, spark.range(500).toDF("key"), ["key"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert max(hot_key_count for _, hot_key_count in partition_counts) < 20_000 / 3


@pytest.mark.usefixtures("small_skew_limits")
def test_lookup_uses_aqe_skew_join_when_table_is_too_large_to_replicate(spark, skewed):
    counts_df = spark.range(60_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    joined_df = lookup(skewed, counts_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df, to_sorted_tuples(skewed.join(counts_df, "key", "left"))
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_key", [0, None])
def test_only_hot_keys_are_salted(spark, skewed, hot_key):
    df = skewed.withColumn(
        "key", F.when(F.col("key") == 0, hot_key).otherwise(F.col("key"))
    )
    lookup_df = spark.range(900).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    joined_df = join_salted(df, lookup_df, ["key"], "id", "left", rows_per_salt=200)
    assert_rows_equal(joined_df, to_sorted_tuples(df.join(lookup_df, "key", "left")))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("name"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 60_000 / 8 * 1.5


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("max_listed", [10, 1_000])
def test_flag_members_handles_large_table(spark, skewed, monkeypatch, max_listed):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", max_listed)
    flagged_df = flag_members(skewed, spark.range(900).toDF("key"), "key", "known")
    expected_df = skewed.select("id", (F.col("key") < 900).eqNullSafe(True))
    assert_rows_equal(flagged_df.select("id", "known"), to_sorted_tuples(expected_df))


def test_unreliable_size_estimate_does_not_allow_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    small_df = spark.range(100)
    exploded_df = small_df.select(F.explode(F.sequence("id", F.lit(10**6))))
    assert sizing.estimate_size_bytes(exploded_df) < 10_000
    assert (sizing.fits_broadcast(small_df), sizing.fits_broadcast(exploded_df)) == (
        True,
        False,
    )


@pytest.mark.usefixtures("small_skew_limits")
def test_group_aggregates_use_aqe_skew_join(skewed):
    result_df = with_group_aggregates(skewed, ["key"], size=F.count("*"))
    assert "skew=true" in get_executed_plan(result_df)
    assert_rows_equal(
        result_df.select("key", "size").distinct(),
        to_sorted_tuples(skewed.groupBy("key").count()),
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("chunking", ["counter", "range"])
def test_running_aggregates_carry_across_chunks(spark, chunking):
    rng = random.Random(3)
    groups = {
        key: [
            (n, rng.randrange(-50, 50))
            for n in sorted(rng.sample(range(-99, 400), size))
        ]
        for key, size in {"hot": 200, "single": 1, "few": 9}.items()
    }
    df = create_small_dataframe(
        spark,
        [(key, *entry) for key, entries in groups.items() for entry in entries],
        {"key": "string", "place": "bigint", "value": "bigint"},
    )
    if chunking == "counter":
        chunked_df = ordered.chunk_by_counter(df, "place", bits=4)
    else:
        chunked_df = ordered.chunk_by_range(df, ["key", "place"])
    assert chunked_df.filter("key = 'hot'").select(ordered.CHUNK).distinct().count() > 4
    for running_agg, combine in (
        (ordered.running_sum, None),
        (ordered.running_max, max),
    ):
        expected = [
            (key, *entry, total)
            for key, entries in groups.items()
            for entry, total in zip(
                entries, accumulate((v for _, v in entries), combine), strict=True
            )
        ]
        result_df = running_agg(chunked_df, "total", F.col("value"), ["place"], ["key"])
        assert_rows_equal(result_df.select("key", "place", "value", "total"), expected)


def test_lag_crosses_chunk_boundaries(spark):
    positions = [-70_000, -1, 0, 1, 65_535, 65_536, 10**12]
    values = [5, None, 3, 9, None, 1, 2]
    df = create_small_dataframe(
        spark,
        [
            ("other", 7, 7),
            *(("key", *entry) for entry in zip(positions, values, strict=True)),
        ],
        {"key": "string", "place": "bigint", "value": "bigint"},
    )
    result_df = ordered.with_lag(df, "previous", "value", F.col("place"), ["key"])
    expected = [(7, None), *zip(positions, [None, *values], strict=False)]
    assert_rows_equal(result_df.select("place", "previous"), expected)


def test_scan_is_repartitioned_only_when_it_has_too_few_splits(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(sizing, "core_count", lambda _: 8)
    for size_bytes in (0, 100_000, 100 * sizing.MEBIBYTE, 10**14):
        assert sizing.spread(skewed, "id", size_bytes) is skewed
    repartitioned_df = sizing.spread(skewed, "id", 3 * sizing.MEBIBYTE)
    partition_counts = (
        repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_counts) == 8
    assert sum(row_count for _, row_count in partition_counts) == skewed.count()


def test_offset_range_join_matches_filter_pushdown(spark, awkward_data):
    records_df = Inputs(spark, awkward_data).records
    in_range_df = records_df.filter(F.col("record_offset").between(100_000, 150_000))
    assert in_range_df.count()
    for max_pushed in (1, 100):
        assert_rows_equal(
            filter_by_offset_ranges(
                records_df, find_offset_ranges(in_range_df), max_pushed
            ),
            to_sorted_tuples(in_range_df),
        )


def find_cooccurring_pairs(spark, groups, min_overlap, **options):
    rows = [(item, group) for group, items in enumerate(groups) for item in items]
    memberships_df = create_small_dataframe(
        spark, rows, {"item": "bigint", "group": "bigint"}
    )
    threshold = F.lit(min_overlap)
    pairs_df = overlap.find_overlapping_pairs(
        memberships_df,
        min_overlap,
        lambda *_: threshold,
        lambda _: threshold,
        **options,
    )
    return pairs_df.select("item_a", "item_b", "shared")


@pytest.mark.parametrize("needed", [1, 3])
def test_overlap_counts_match_brute_force(spark, needed):
    rng = random.Random(needed)
    groups = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 3, 4, 9, 25])))
        for _ in range(40)
    ]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= needed
    ]
    assert_rows_equal(
        find_cooccurring_pairs(spark, groups, needed, block_size=4), expected
    )


def test_overlap_with_jaccard_threshold_matches_brute_force(spark):
    rng = random.Random(5)
    groups_by_item = defaultdict(set)
    for group in range(40):
        for item in rng.sample(range(50), rng.choice([1, 2, 3, 9, 20])):
            groups_by_item[item].add(group)
    rows = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    pairs_df = overlap.find_overlapping_pairs(
        create_small_dataframe(spark, rows, {"item": "bigint", "group": "bigint"}),
        min_size=3,
        needed=lambda a, b: F.ceil((a + b) / 4),
        least_needed=lambda size: F.ceil(size / 3),
        block_size=4,
    )
    expected = [
        (a, b, len(left), len(right), len(left & right))
        for (a, left), (b, right) in combinations(sorted(groups_by_item.items()), 2)
        if min(len(left), len(right)) >= 3
        and 3 * len(left & right) >= len(left | right)
    ]
    assert_rows_equal(pairs_df, expected)


def test_overlap_avoids_pair_explosion_in_large_groups(spark):
    """Enumerating all pairs in the two large groups would produce 3.6 billion rows."""
    items = range(60_000)
    pairs = [(item, item + 1) for item in items[::2]]
    assert_rows_equal(
        find_cooccurring_pairs(spark, [items, items, *pairs], 3),
        [(*pair, 3) for pair in pairs],
    )


def test_similar_pairs_prunes_candidates_in_wide_groups(spark, monkeypatch):
    rng, candidate_dfs = random.Random(9), []
    groups_by_item = {item: set(rng.sample(range(100), 8)) for item in range(1_200)}
    groups_by_item |= {
        1_200 + n: groups_by_item[n] | {1_000 + n // 2} for n in range(40)
    }
    original_add_wide = overlap._add_wide
    monkeypatch.setattr(
        overlap,
        "_add_wide",
        lambda pairs, wide: candidate_dfs.append(pairs)
        or original_add_wide(pairs, wide),
    )
    rows = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    memberships_df = create_small_dataframe(
        spark, rows, {"item": "bigint", "group": "bigint"}
    )
    actual = set(
        to_sorted_tuples(
            overlap.find_similar_pairs(memberships_df, 3, 0.3, block_size=10)
        )
    )

    overlapping_pairs = [
        (a, b, len(left), len(right), len(left & right))
        for (a, left), (b, right) in combinations(groups_by_item.items(), 2)
        if left & right
    ]
    expected = {
        row
        for row in overlapping_pairs
        if 10 * row[4] >= 3 * (row[2] + row[3] - row[4])
    }
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)
    assert candidate_dfs[0].count() < len(overlapping_pairs) / 5
