"""Detect benchmark contamination in training data, including edited and paraphrased copies.

Short word n-grams from benchmark items serve as seeds. The first scan computes each seed's document
frequency. The second selects candidate passages that share a rare seed with an item, or enough
common seeds to indicate a widely copied item. Word-level Smith-Waterman alignment verifies them.

Benchmark items are broadcast, in batches if necessary, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import (
    Steps,
    bounded_batches,
    filter_with_doc_id,
    sanitize_text,
    split_by_ids,
    select_texts,
)
from footfall.llm.vectors import find, groups, lengths_to_offsets, ranges
from footfall.llm.words import hash_ngrams, split_alphanumeric_words, rebatch_by_bytes
from footfall.operators.joins import lookup

# Per-word alignment scoring: match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

ITEM_BYTES_PER_SCAN = 16 << 20

_MATCH_COLUMNS = ("doc_id", "item", "item_words", "score", "start_word", "end_word")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for candidate selection and match verification.

    A seed is an n-gram of ``seed_words`` words. It is rare if it produces at most
    ``rare_count + rare_share * num_documents`` document-item pairs. A candidate without a rare seed
    must contain at least ``common_share`` of the item's seeds. Similarity is the alignment score
    divided by the exact-match score, with item length capped at ``long_item_words`` so that long
    excerpts also match.
    """

    seed_words: int = 3
    rare_count: int = 50
    rare_share: float = 1e-4
    common_share: float = 0.1
    min_similarity: float = 0.45
    long_item_words: int = 50
    min_item_words: int = 6

    def full_score(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the alignment score corresponding to a similarity of 1."""
        return MATCH * np.minimum(item_lengths, self.long_item_words)

    def min_score(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the match threshold, at least the exact-match score for ``min_item_words``."""
        threshold = self.min_similarity * self.full_score(item_lengths)
        return np.maximum(threshold, MATCH * self.min_item_words)


class Alignment(NamedTuple):
    """The score of the best local alignment and its word offsets in the passage."""

    score: int
    start: int
    end: int


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity``
    (capped at 1), ``start_word`` and ``end_word`` (zero-based, end-exclusive). Ties resolve to the
    earliest alignment. Matching ignores case and punctuation, and null texts never match. Items
    shorter than ``min_item_words`` are skipped because they could match by chance. Duplicate rows
    in either input are reported once. Text is never truncated, rows with a null ``doc_id`` are
    dropped, and extra columns are ignored. The result is empty if either input is empty.
    """
    texts_df = select_texts(documents)
    with Steps(documents.sparkSession) as steps:
        items = benchmark.select(
            "item_id", sanitize_text("text").alias("text")
        ).distinct()
        items = steps.store(items.withColumn("item", F.xxhash64("text")))
        unique_items = items.select("item", "text").distinct()
        row_size = F.octet_length("text") + 8
        rare_threshold = config.rare_count + config.rare_share * texts_df.count()
        match_dfs = [
            steps.store(_copies(texts_df, _SeedIndex(batch, config), rare_threshold))
            for batch in bounded_batches(
                unique_items, "item", row_size, ITEM_BYTES_PER_SCAN
            )
        ]
        empty_df = texts_df.select(
            *(F.col("doc_id").alias(c) for c in _MATCH_COLUMNS)
        ).limit(0)
        matches = lookup(
            reduce(DataFrame.union, match_dfs, empty_df), items.drop("text"), ["item"]
        )
        full_score = MATCH * F.least("item_words", F.lit(config.long_item_words))
        similarity = F.least(F.col("score") / full_score, F.lit(1.0)).alias(
            "similarity"
        )
        best_match = F.min(
            F.struct(-F.col("score"), "start_word", "end_word", "score", similarity)
        )
        return steps.keep(
            matches.groupBy("doc_id", "item_id")
            .agg(best_match.alias("a"))
            .select(
                "doc_id",
                "item_id",
                "a.score",
                "a.similarity",
                "a.start_word",
                "a.end_word",
            )
        )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, leaving the remaining rows unchanged."""
    leaks = find_leaks(documents, benchmark, config).select("doc_id")
    candidates, clean = split_by_ids(filter_with_doc_id(documents), leaks)
    return clean.union(
        candidates.join(leaks, candidates["doc_id"] == leaks["doc_id"], "left_anti")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment in O(len(passage)) memory. A reverse pass finds its start."""
    score, item_end, end = _best_end(item, passage)
    _, _, length = _best_end(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment's score and its end offsets in the item and the passage.

    The gap penalty is linear, so gaps along a matrix row reduce to a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        np.maximum(np.maximum(diagonal, row[1:] - GAP), 0, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), item_end, end
    return best


class _SeedIndex:
    """A batch of tokenized items with an inverted index from sorted ``seeds`` to items."""

    def __init__(self, items: pa.Table, config: LeakDetectionConfig) -> None:
        words = split_alphanumeric_words(items["text"].combine_chunks())
        self.rules = config
        self.names = items["item"].to_numpy()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.lengths = words.counts
        hashes, offsets = hash_ngrams(self.words, self.offsets, config.seed_words)
        item_indices = np.repeat(np.arange(len(items)), np.diff(offsets))
        is_eligible = self.lengths[item_indices] >= config.min_item_words
        self.seeds, seed_ids = np.unique(hashes[is_eligible], return_inverse=True)
        pair_keys = np.unique(seed_ids * len(items) + item_indices[is_eligible])
        seed_ids, self.holders = np.divmod(pair_keys, len(items))
        self.holder_counts = np.bincount(seed_ids, minlength=len(self.seeds))
        self.holder_offsets = lengths_to_offsets(self.holder_counts)
        seed_counts = np.bincount(self.holders, minlength=len(items))
        self.needed = np.ceil(
            config.common_share * np.minimum(seed_counts, config.long_item_words)
        )

    def hits(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row index, word hashes, seed positions, seed IDs) for each text with a seed."""
        words = split_alphanumeric_words(texts)
        word_hashes = words.hashes()
        hashes, offsets = hash_ngrams(word_hashes, words.offsets, self.rules.seed_words)
        positions, seeds = find(self.seeds, hashes)
        for row, hit_indices in groups(
            np.searchsorted(offsets, positions, side="right") - 1
        ):
            text = word_hashes[words.offsets[row] : words.offsets[row + 1]]
            yield row, text, positions[hit_indices] - offsets[row], seeds[hit_indices]

    def joined(
        self, seeds: np.ndarray, is_rare: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (item, shared seeds) for candidates with a rare seed or enough common seeds."""
        seeds = np.unique(seeds)
        items = self.holders[
            ranges(self.holder_offsets[seeds], self.holder_counts[seeds])
        ]
        seeds = np.repeat(seeds, self.holder_counts[seeds])
        hit_items, inverse, hit_counts = np.unique(
            items, return_inverse=True, return_counts=True
        )
        is_candidate = hit_counts >= self.needed[hit_items]
        is_candidate[inverse[is_rare[seeds]]] = True
        return ((item, seeds[items == item]) for item in hit_items[is_candidate])

    def copies(
        self, item: int, text: np.ndarray, positions: np.ndarray
    ) -> Iterator[Alignment]:
        """Align an item with the passage around each cluster of seed hits and yield the matches.

        Gap penalties keep an alignment under three times the item's length, so windowing misses no
        matches. Passages with too few of the item's words to reach the minimum score are skipped.
        """
        words = self.words[self.offsets[item] : self.offsets[item + 1]]
        radius = len(words) * (MATCH + GAP) // GAP
        min_score = self.rules.min_score(len(words))
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
        ):
            offset = max(0, cluster[0] - radius)
            passage = text[offset : cluster[-1] + radius]
            prefix_sums = lengths_to_offsets(
                np.where(np.isin(passage, words), MATCH, -min(MISMATCH, GAP))
            )
            if (prefix_sums - np.minimum.accumulate(prefix_sums)).max() >= min_score:
                score, start, end = smith_waterman(words, passage)
                if score >= min_score:
                    yield Alignment(score, offset + start, offset + end)


def _copies(texts_df: DataFrame, index: _SeedIndex, rare_threshold: float) -> DataFrame:
    """Run both corpus scans for one item batch. Spark broadcasts the index in the UDF closures."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            if seeds := [np.unique(seeds) for *_, seeds in index.hits(batch["text"])]:
                yield pa.record_batch({"seed": np.concatenate(seeds)})

    counts = (
        texts_df.mapInArrow(extract_seeds, "seed long")
        .groupBy("seed")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        counts["seed"].to_numpy(), counts["count"].to_numpy(), len(index.seeds)
    )
    is_rare = doc_freq * index.holder_counts <= rare_threshold

    def align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            doc_ids = batch["doc_id"].to_numpy()
            rows = [
                (doc_ids[row], index.names[item], index.lengths[item], *alignment)
                for row, text, positions, seeds in index.hits(batch["text"])
                for item, shared_seeds in index.joined(seeds, is_rare)
                for alignment in index.copies(
                    item, text, positions[np.isin(seeds, shared_seeds)]
                )
            ]
            columns = np.array(rows, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T
            yield pa.record_batch(dict(zip(_MATCH_COLUMNS, columns, strict=True)))

    return texts_df.mapInArrow(
        align_candidates, ", ".join(f"{c} long" for c in _MATCH_COLUMNS)
    )
