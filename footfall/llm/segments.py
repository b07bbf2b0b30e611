"""Executor-side shingling, segment signatures and exact Jaccard comparison.

The shingle hash space is partitioned into equal ranges called segments. Two similar sets differ in
fewer shingles than there are segments, so by the pigeonhole principle some segments match exactly.
The number of segments required depends on set size, so sizes are grouped into bands, and each pair
is searched for in the band of its smaller set.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.vectors import mix64, lengths_to_offsets, ranges, runs
from footfall.llm.words import split_lowercase_words, hash_ngrams

_MATRIX_CELLS = 4 << 20


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text shorter than ``shingle_words`` gets one shingle, or an empty set if it has no words.
        """
        words = split_lowercase_words(texts)
        lengths = np.where(words.counts > 0, np.maximum(words.counts, shingle_words), 0)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], words.counts)] = words.hashes()
        hashes, offsets = hash_ngrams(padded, starts, shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_idx, _ = runs(hashes, np.repeat(np.arange(len(texts)), np.diff(offsets)))
        return cls(hashes[unique_idx], np.searchsorted(unique_idx, offsets))

    @classmethod
    def of_column(cls, shingles: pa.ListArray) -> "ShingleSets":
        """Deserialize sets written by :meth:`to_column`."""
        offsets = shingles.offsets.to_numpy().astype(np.int64)
        return cls(shingles.flatten().to_numpy().view(np.uint64), offsets - offsets[0])

    def to_column(self) -> pa.ListArray:
        """Serialize the sets as arrays of longs."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.hashes.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "ShingleSets":
        """Return the sets at the given row indices."""
        sizes = self.sizes[rows]
        return type(self)(
            self.hashes[ranges(self.offsets[rows], sizes)], lengths_to_offsets(sizes)
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash each set to two longs. The low bit of the first is cleared for use as a flag."""
        slices = (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slices)), np.int64)
        return halves[0::2] & -2, halves[1::2].copy()


class Segments(NamedTuple):
    """Sets partitioned into segments for their own size band or the band below.

    ``slack`` is the minimum number of segments a set shares with any similar set in that band.
    ``spare`` is the number of probes it can skip, out of two per segment.
    """

    rows: np.ndarray
    sets: ShingleSets
    bands: np.ndarray
    counts: np.ndarray
    slack: np.ndarray
    spare: np.ndarray

    def signatures(self) -> "Signatures":
        """Compute an additive signature per segment, so subtracting a hash removes its shingle."""
        offsets = lengths_to_offsets(self.counts)
        sizes = self.sets.sizes
        hashes = self.sets.hashes
        set_ids = np.repeat(np.arange(len(self.rows)), self.counts)
        ordinals = np.arange(offsets[-1]) - offsets[set_ids]
        bins = (hashes >> 33).view(np.int64) * np.repeat(self.counts, sizes) >> 31
        bins += np.repeat(offsets[:-1], sizes)
        sums = mix64(((self.bands[set_ids] + 1 << 32) | ordinals).view(np.uint64))
        np.add.at(sums, bins, hashes)
        return Signatures(
            set_ids, ordinals, sums, np.bincount(bins, minlength=len(sums)), bins
        )


class Signatures(NamedTuple):
    """Each segment's set index, ordinal, signature and size, and each shingle's segment index."""

    owners: np.ndarray
    numbers: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray
    homes: np.ndarray


class Partitioning:
    """The size bands and segment counts for a given shingle length and Jaccard threshold."""

    def __init__(self, shingle_words: int, threshold: float) -> None:
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )
        self.shingle_words = shingle_words
        self._shared = ratio.numerator
        self._united = ratio.denominator
        # Bands are wide enough that any smaller similar set is in the same band or the one below.
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.floor((upper_bounds[-1] + 1) * max(Fraction(3, 2), 1 / ratio))
            )
        self._tops = np.array(upper_bounds)

    def cut(self, sets: ShingleSets) -> Iterator[tuple[bool, Segments]]:
        """Partition the sets into segments, yielding ``(is_own_band, segments)``.

        Sets are segmented for their own band first, then for the band below if they can match there.
        """
        numer, denom = self._shared, self._united
        own_bands = np.searchsorted(self._tops, sets.sizes)
        probes_lower = (own_bands > 0) & (
            sets.sizes * numer <= self._tops[own_bands - 1] * denom
        )
        for is_own_band, mask in ((True, sets.sizes > 0), (False, probes_lower)):
            rows = np.flatnonzero(mask)
            sizes = sets.sizes[rows]
            bands = own_bands[rows] - (not is_own_band)
            band_max_dist = self._tops[bands] * (denom - numer) // numer
            # Extra segments prevent a few chance matches from flagging a set as a near-duplicate.
            counts = band_max_dist + band_max_dist // 8 + 2
            size_sums = sizes + np.minimum(sizes, self._tops[bands])
            max_dist_to_smaller = size_sums * (denom - numer) // (denom + numer)
            max_dist = (
                sizes * (denom - numer) // numer if is_own_band else max_dist_to_smaller
            )
            spare = 2 * counts - (max_dist_to_smaller + 1)
            yield is_own_band, Segments(
                rows, sets.take(rows), bands, counts, counts - max_dist, spare
            )

    def links(self, sets: ShingleSets) -> np.ndarray:
        """Return the symmetric adjacency matrix of set pairs that meet the Jaccard threshold."""
        distances = _pairwise_distances(sets)
        size_sums = np.add.outer(sets.sizes, sets.sizes)
        adjacency = (size_sums - distances) * self._united >= (
            size_sums + distances
        ) * self._shared
        np.fill_diagonal(adjacency, False)
        return adjacency


def sharing_owners(postings: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``owner`` of every signature that has multiple owners.

    ``postings`` must be sorted by ``signature``. Only one posting is carried between batches, so a
    signature may have any number of postings. Consecutive duplicate postings count once.
    """
    signatures = owners = np.zeros(0, np.int64)
    last_was_emitted = False
    for batch in filter(len, postings):
        signatures = np.append(signatures[-1:], batch["signature"].to_numpy())
        owners = np.append(owners[-1:], batch["owner"].to_numpy())
        unique_idx, _ = runs(signatures, owners)
        _, lengths = runs(signatures[unique_idx])
        should_emit = np.repeat(lengths > 1, lengths)
        should_emit[0] &= not last_was_emitted
        yield pa.record_batch({"owner": owners[unique_idx[should_emit]]})
        if len(unique_idx) > 1:
            last_was_emitted = should_emit[-1]


def _pairwise_distances(sets: ShingleSets) -> np.ndarray:
    """Return the size of the symmetric difference for every pair of sets.

    Shingles found in only one set or in all sets need no pairwise comparison, and near-duplicates
    consist mostly of those.
    """
    num_sets = len(sets.sizes)
    rows = np.repeat(np.arange(num_sets), sets.sizes)
    _, columns, doc_freq = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    needs_comparison = (doc_freq > 1) & (doc_freq < num_sets)
    mask = needs_comparison[columns]
    rows = rows[mask]
    columns = lengths_to_offsets(needs_comparison)[columns[mask]]
    overlap = np.full((num_sets, num_sets), np.count_nonzero(doc_freq == num_sets))
    num_columns = np.count_nonzero(needs_comparison)
    block_width = _MATRIX_CELLS // num_sets
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros((num_sets, min(block_width, num_columns - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlap += (matrix @ matrix.T).astype(np.int64)
    return np.add.outer(sets.sizes, sets.sizes) - 2 * overlap
