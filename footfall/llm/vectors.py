"""Executor-side NumPy helpers for ragged arrays and for serializing arrays before a shuffle."""

import struct
from collections.abc import Iterator

import numpy as np
import zstandard

_ARRAY_HEADER = "<cQ"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of ``num_partitions`` equal-width ranges."""
    return (((hashes >> 32) * np.uint64(num_partitions)) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label and its indices, both in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, length in zip(*runs(labels[order]), strict=True):
        yield int(labels[order[start]]), order[start : start + length]


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative counts to the smallest signed integer type that holds them."""
    return counts.astype(np.min_scalar_type(-int(counts.max(initial=0)) - 1))


def sum_by(labels: np.ndarray, counts: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the counts for each label from 0 to ``num_labels - 1``."""
    return downcast_counts(np.bincount(labels, counts, num_labels))


def find(sorted_keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in ``sorted_keys``, and of the matching keys."""
    prefix_bits = min(24, len(sorted_keys).bit_length() + 5)
    prefix_bitmap = np.zeros(1 << prefix_bits, bool)
    prefix_bitmap[sorted_keys >> (64 - prefix_bits)] = True
    candidate_indices = np.flatnonzero(prefix_bitmap[hashes >> (64 - prefix_bits)])
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidate_indices]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == hashes[candidate_indices]
    return candidate_indices[is_match], key_indices[is_match]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays to a compressed blob, which shuffles far faster than a row per value."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        header = struct.pack(_ARRAY_HEADER, array.dtype.char.encode(), len(array))
        chunks.append(compressor.compress(header))
        for byte_plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks.append(compressor.compress(np.ascontiguousarray(byte_plane)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a blob produced by :func:`pack`."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(payload):
        dtype_code, length = struct.unpack_from(_ARRAY_HEADER, payload, offset)
        offset += struct.calcsize(_ARRAY_HEADER)
        array = np.empty(length, dtype_code.decode())
        for byte_plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            byte_plane[:] = np.frombuffer(payload, np.uint8, length, offset)
            offset += length
        arrays.append(array)
    return arrays
