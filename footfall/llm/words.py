"""Executor-side helpers for vectorized tokenization and hashing of text batches."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.vectors import mix64, lengths_to_offsets, ranges

BATCH_BYTES = 1 << 20

_HASH_BATCH_SIZE = 4_096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of data in ``column``. Rows are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(_byte_sizes(batch[column]) + 8)
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - buffered_bytes
                    )
                ),
            )
            buffer.append(batch.slice(start, end - start))
            buffered_bytes = buffered_bytes + offsets[end] - offsets[start]
            start = end
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``.

    Each code is an index into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then tokenize with :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase Unicode alphanumeric words, treating punctuation as a delimiter."""
    offsets, data = _string_buffers(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    cleaned_bytes = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    cleaned = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned_bytes)
    )
    return split_words(pc.utf8_lower(cleaned))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing a pseudo-random value per (position, byte) pair."""
    if len(strings) > _HASH_BATCH_SIZE:
        starts = range(0, len(strings), _HASH_BATCH_SIZE)
        return np.concatenate(
            [hash_strings(strings.slice(start, _HASH_BATCH_SIZE)) for start in starts]
        )
    offsets, data = _string_buffers(strings)
    positions = ranges(np.zeros(len(strings), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(((positions + 1) << 8) | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]) + _HASH_MULTIPLIER)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text, and per-text offsets into them."""
    num_windows = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = hashes[:num_windows]
    for shift in range(1, ngram_size):
        ngram_hashes = mix64(
            ngram_hashes * _HASH_MULTIPLIER + hashes[shift : shift + num_windows]
        )
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return ngram_hashes[ranges(offsets[:-1], ngram_counts)], lengths_to_offsets(
        ngram_counts
    )


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_nested(values.type):
        return pc.list_value_length(values).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def _string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and UTF-8 data of a string array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
