"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document has a deterministic hash position. A source is repeated for as many full epochs as fit
in its target, and the remainder is filled with its documents below a position threshold. The
threshold is found from histograms of word count by position, refining only the bucket where the
budget runs out. Positions are stable, so the mix for a smaller budget is a subset of the mix for a
larger one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import WORD, Steps, filter_with_doc_id, select_texts
from footfall.operators.joins import lookup
from footfall.operators.ordered import chunk_by_range, running_sum
from footfall.session import collect_scalar

POSITION_BITS = 60
BUCKET_BITS = 10


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, given a ``weight`` per ``source``.

    The sources share a word ``budget``, which defaults to the total word count. Each source is
    capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (words sampled),
    ``source`` and ``copies``. Each source is within half a document of its target.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null texts have size 0. Duplicate rows are all counted
    and get the same number of copies. Texts are not truncated. Rows without a ``doc_id`` and extra
    columns are ignored. Empty input returns no rows.
    """
    with Steps(documents.sparkSession) as steps:
        sizes = steps.keep(_document_sizes(documents, seed))
        quotas = _compute_quotas(steps, sizes, weights, budget, max_repeats)
    copies = _copies(F.col("position"))
    return lookup(sizes, quotas, ["key"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "key.source",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the document rows unchanged, each repeated as often as :func:`plan_mix` specifies."""
    with Steps(documents.sparkSession) as steps:
        quotas = _compute_quotas(
            steps,
            steps.store(_document_sizes(documents, seed)),
            weights,
            budget,
            max_repeats,
        )
    keyed = filter_with_doc_id(documents).select(
        F.struct("*").alias("row"), _source_join_key(), _hash_position(seed)
    )
    repeats = F.array_repeat(F.lit(True), _copies(F.col("position")).cast("int"))
    return (
        lookup(keyed, quotas, ["key"]).select("row", F.explode(repeats)).select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _hash_position(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(doc_hash, 64 - POSITION_BITS).alias("position")


def _copies(position: Column) -> Column:
    return F.col("epochs") + (position < F.col("threshold")).cast("long")


def _document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    texts = select_texts(documents, source=F.col("source"))
    return texts.select("doc_id", _source_join_key(), _hash_position(seed), word_count)


def _compute_quotas(
    steps: Steps,
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_repeats: int,
) -> DataFrame:
    """Compute each source's word ``target``, full ``epochs`` and partial-epoch ``threshold``."""
    if max_repeats < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "The budget cannot be negative, and max_repeats must be 1 or more."
        )
    positive_weights = weights.filter(F.col("weight") > 0).select(
        _source_join_key(), F.col("weight").cast("double")
    )
    sources = steps.store(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.groupBy("key").agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumn("cap", F.col("source_size") * max_repeats)
    )
    size = F.col("source_size")
    target = F.col("target")
    scale = _words_per_weight(
        sources, collect_scalar(sources, F.sum(size)) if budget is None else budget
    )
    targets = (
        sources.withColumn("target", F.least(F.zeroifnull("weight") * scale, "cap"))
        .withColumn("epochs", F.floor(F.zeroifnull(F.try_divide(target, size))))
        .withColumn("wanted", target - F.col("epochs") * size)
    )
    thresholds = _compute_thresholds(
        steps, sizes, targets.filter("wanted > 0").select("key", "wanted")
    )
    return steps.keep(
        targets.join(thresholds, "key", "left")
        .select(
            "key", size, target, "epochs", F.zeroifnull("threshold").alias("threshold")
        )
        .hint("rebalance")
    )


def _words_per_weight(sources: DataFrame, budget: float | None) -> float:
    """Find the scale at which ``min(cap, scale * weight)`` sums to the budget (water-filling).

    Sources reach their caps in order of ``cap / weight``. Assuming that only a prefix of them is
    capped never overestimates the scale, so the maximum over all prefixes is the solution.
    """
    cap, weight = F.col("cap"), F.col("weight")
    order = [cap / weight, "key"]
    chunked = chunk_by_range(sources.filter(weight.isNotNull()), order)
    total_weight = collect_scalar(chunked, F.sum(weight))
    chunked = running_sum(
        running_sum(chunked, "caps", cap, order), "weights", weight, order
    )
    remaining_words = F.lit(budget) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("weights") - weight), weight
    )
    return collect_scalar(chunked, F.max(remaining_words / remaining_weight)) or 0.0


def _compute_thresholds(
    steps: Steps, sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the position below which each source's word count is closest to ``wanted``."""
    words, thresholds = F.col("words"), []
    preceding_words = (
        F.sum(words).over(Window.partitionBy("key").orderBy("bucket")) - words
    )
    for shift in reversed(range(0, POSITION_BITS, BUCKET_BITS)):
        bucket = F.shiftright("position", shift).alias("bucket")
        bucketed = sizes.select("key", "position", "size", bucket)
        boundaries = steps.store(
            bucketed.groupBy("key", "bucket")
            .agg(
                F.sum("size").alias("words"),
                F.expr("min(position) < max(position) AS open"),
            )
            .join(remainders, "key")
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .filter("0 <= wanted AND wanted < words")
        )
        cutoff = F.col("bucket") + (2 * F.col("wanted") >= words).cast("long")
        thresholds.append(
            boundaries.filter("NOT open").select("key", F.shiftleft(cutoff, shift))
        )
        unresolved = boundaries.filter("open")
        if unresolved.isEmpty():
            break
        sizes = steps.store(
            lookup(bucketed, unresolved, ["key", "bucket"], "left_semi")
        )
        remainders = unresolved.select("key", "wanted")
    return reduce(DataFrame.union, thresholds).toDF("key", "threshold")
