"""Detect personal data (PII) and bootstrap context patterns to discover more.

Addresses and numbers with a strict format are the seeds. Their surrounding words form patterns such
as ``reach me at *``. Confidence propagates over a bipartite graph of patterns and instances
(Brin 1998; Pantel and Pennacchiotti 2006): a pattern's confidence is the fraction of its corpus
occurrences that contain PII, and an identifier takes the confidence of its best pattern. Discovered
identifiers serve as evidence for further patterns in the next iteration.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.corpus import Steps, bounded_batches, select_texts
from footfall.llm.mentions import (
    DISCOVERED_KIND,
    find_all_mentions,
    extract_context_patterns,
)
from footfall.llm.vectors import find
from footfall.llm.words import hash_ngrams, split_alphanumeric_words, rebatch_by_bytes
from footfall.operators.joins import join_salted

PATTERN_BYTES_PER_SCAN = 32 << 20

_MENTIONS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)


class Findings(NamedTuple):
    """Detected PII spans and the learned context patterns.

    ``spans`` has the columns ``doc_id``, ``kind``, ``start``, ``end`` and ``confidence``.
    ``patterns`` has one row per trusted ``pattern`` with its ``confidence`` and ``support``, the
    number of distinct known instances it co-occurs with.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.6,
) -> Findings:
    """Find all seeds (confidence 1) and every mention of an identifier discovered by a pattern.

    Offsets are zero-based code points, with ``end`` exclusive. Seeds of different kinds may
    overlap; discovered spans (kind ``identifier``) never overlap another span. Null or empty texts
    have no spans. Spans from duplicate rows are deduplicated, and duplicates do not increase a
    pattern's support. Texts are not truncated. Rows without a ``doc_id`` and extra columns are
    ignored. Empty input returns no spans.
    """
    texts = select_texts(documents)
    is_seed = F.col("kind") != DISCOVERED_KIND
    with Steps(documents.sparkSession) as steps:
        mentions = steps.store(
            texts.mapInArrow(_extract_mentions, from_arrow_schema(_MENTIONS_SCHEMA))
        )
        edges = _pattern_graph(steps, texts, mentions, min_support)
        known_pii = seeds = mentions.where(is_seed).select(
            "instance", F.lit(1.0).alias("belief")
        )
        known_pii = steps.store(known_pii.distinct())
        for _ in range(max(1, iterations)):
            patterns = steps.store(
                _select_trusted_patterns(edges, known_pii, min_support, min_confidence)
            )
            if patterns.isEmpty():
                break
            scored = join_salted(edges, patterns, ["pattern"], "instance")
            scored = scored.select(
                "instance", F.col("confidence").alias("belief")
            ).union(seeds)
            known_pii = steps.store(
                scored.groupBy("instance").agg(F.max("belief").alias("belief"))
            )
        spans = join_salted(mentions, known_pii, ["instance"], "doc_id").select(
            "doc_id", "kind", "start", "end", F.col("belief").alias("confidence")
        )
        return Findings(steps.keep(spans.distinct()), steps.keep(patterns))


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract mentions and their context patterns, emitting each instance as a hash.

    The hash includes the kind, which distinguishes seeds from non-seed mentions of the same value.
    """
    for batch in rebatch_by_bytes(batches):
        rows = [
            {
                "doc_id": row["doc_id"],
                **mention._asdict(),
                "instance": _hash_instance(
                    mention.kind, row["text"][mention.start : mention.end]
                ),
                "patterns": extract_context_patterns(row["text"], mention),
            }
            for row in batch.filter(
                pc.match_substring_regex(batch["text"], "[0-9@_]")
            ).to_pylist()
            for mention in find_all_mentions(row["text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)


def _hash_instance(kind: str, value: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{kind}:{value.lower()}".encode()) >> 1


def _pattern_graph(
    steps: Steps, texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Build pattern-instance edges, each weighted by its ``share`` of the pattern's occurrences."""
    edges = steps.store(
        mentions.select(F.explode("patterns").alias("pattern"), "instance")
        .groupBy("pattern", "instance")
        .agg(F.count("*").alias("together"))
    )
    candidates = steps.store(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("together").alias("filled"))
        .where(F.col("instances") >= min_support)
    )
    n_bytes = F.octet_length("pattern") + 8
    batches = bounded_batches(
        candidates.select("pattern"), "pattern", n_bytes, PATTERN_BYTES_PER_SCAN
    )
    batch_counts = [
        steps.store(_count_pattern_occurrences(texts, batch[0].combine_chunks()))
        for batch in batches
    ]
    totals = reduce(
        DataFrame.union, batch_counts, candidates.select("pattern", "filled")
    )
    totals = totals.groupBy("pattern").agg(F.max("filled").alias("occurrences"))
    totals = totals.join(candidates, "pattern")
    share = F.col("together") / (F.col("occurrences") + 1)
    edges = join_salted(edges, totals, ["pattern"], "instance", size="instances")
    return steps.store(edges.select("pattern", "instance", share.alias("share")))


def _count_pattern_occurrences(texts: DataFrame, patterns: pa.Array) -> DataFrame:
    """Count occurrences of each pattern's words, regardless of what fills the wildcard."""
    words = split_alphanumeric_words(patterns)
    ngram_index = []
    for size in set(words.counts.tolist()) - {0}:
        hashes, offsets = hash_ngrams(words.hashes(), words.offsets, size)
        rows = np.flatnonzero(words.counts == size)
        ngrams, inverse_indices = np.unique(hashes[offsets[rows]], return_inverse=True)
        ngram_index.append((size, ngrams, inverse_indices, patterns.take(rows)))
    index_bc = texts.sparkSession.sparkContext.broadcast(ngram_index)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            size: np.zeros(len(ngrams), np.int64) for size, ngrams, *_ in index_bc.value
        }
        for batch in rebatch_by_bytes(batches):
            text_words = split_alphanumeric_words(batch["text"])
            word_hashes = text_words.hashes()
            for size, ngrams, *_ in index_bc.value:
                _, hits = find(
                    ngrams, hash_ngrams(word_hashes, text_words.offsets, size)[0]
                )
                np.add.at(totals[size], hits, 1)
        for size, _, inverse_indices, pattern_strings in index_bc.value:
            counts = totals[size][inverse_indices]
            yield pa.record_batch({"pattern": pattern_strings, "n": counts}).filter(
                counts > 0
            )

    counts = texts.mapInArrow(count_matches, "pattern string, n long")
    return counts.groupBy("pattern").agg(F.sum("n").alias("n"))


def _select_trusted_patterns(
    edges: DataFrame, known_pii: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    return (
        join_salted(edges, known_pii, ["instance"], "pattern")
        .groupBy("pattern")
        .agg(
            F.round(F.sum(F.col("share") * F.col("belief")), 9).alias("confidence"),
            F.count("*").alias("support"),
        )
        .where(
            (F.col("confidence") >= min_confidence) & (F.col("support") >= min_support)
        )
    )
