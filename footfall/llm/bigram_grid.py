"""Partition a corpus's bigrams across a square grid of cells as compressed payloads.

The hash of a bigram's first word selects the row and the hash of its second selects the column.
This avoids skew from frequent words and limits each word's statistics to one row and one column.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.vectors import (
    groups,
    downcast_counts,
    pack,
    hash_to_partition,
    runs,
    unpack,
)
from footfall.llm.words import hash_strings, split_lowercase_words, rebatch_by_bytes
from footfall.session import create_small_dataframe

TEXT_BYTES_PER_BATCH = 10 << 20
FAN_OUT = 512

_PAYLOAD_SCHEMA = "address long, parcel binary"


class Bigrams(NamedTuple):
    """Bigrams as index pairs into the sorted hashes in ``words``, with per-bigram ``values``."""

    words: np.ndarray
    left: np.ndarray
    right: np.ndarray
    values: Sequence[np.ndarray]

    @classmethod
    def of_texts(cls, texts: pa.Array, *doc_values: np.ndarray) -> "Bigrams":
        """Build one bigram per word and per end of text. The empty string is the BOS/EOS token."""
        tokens = split_lowercase_words(texts)
        hashes = np.append(hash_strings(tokens.distinct), hash_strings(pa.array([""])))
        vocab, word_ids = np.unique(hashes, return_inverse=True)
        word_ids = word_ids.astype(np.int32)
        right = np.insert(word_ids[tokens.codes], tokens.offsets[1:], word_ids[-1])
        values = [np.repeat(value, tokens.counts + 1) for value in doc_values]
        return cls(vocab, np.roll(right, 1), right, values)

    @classmethod
    def of_parcel(cls, payload: bytes) -> "Bigrams":
        """Deserialize a payload produced by :meth:`to_parcel`."""
        vocab, left, right, *values = unpack(payload)
        return cls(vocab, left, right, values)

    @classmethod
    def of_parcels(cls, payloads: pa.Array) -> "Bigrams":
        """Deserialize payloads and concatenate their bigrams in order, merging vocabularies."""
        parts = [cls.of_parcel(payload.as_py()) for payload in payloads]
        vocab, word_ids = np.unique(
            np.concatenate([p.words for p in parts]), return_inverse=True
        )
        id_maps = np.split(
            word_ids.astype(np.int32), np.cumsum([len(p.words) for p in parts])[:-1]
        )
        columns = [
            (ids[p.left], ids[p.right], *p.values) for ids, p in zip(id_maps, parts)
        ]
        left, right, *values = map(np.concatenate, zip(*columns, strict=True))
        return cls(vocab, left, right, values)

    def to_parcel(self) -> bytes:
        """Serialize the bigrams to a compressed payload."""
        return pack(self.words, self.left, self.right, *self.values)

    def keys(self) -> np.ndarray:
        """Return an int64 sort key per bigram, ordering by left word and then right word."""
        return self.left.astype(np.int64) << 32 | self.right

    def take(self, indices: np.ndarray) -> "Bigrams":
        """Select the bigrams at ``indices`` and drop unused words from the vocabulary."""
        word_ids = np.concatenate([self.left[indices], self.right[indices]])
        used_ids = np.sort(word_ids)
        used_ids = used_ids[runs(used_ids)[0]]
        id_map = np.empty(len(self.words), np.int32)
        id_map[used_ids] = np.arange(len(used_ids))
        values = [value[indices] for value in self.values]
        return type(self)(self.words[used_ids], *np.split(id_map[word_ids], 2), values)

    def summed(self) -> "Bigrams":
        """Group by bigram and sum the values, ordering the result by :meth:`keys`."""
        keys = self.keys()
        order = np.argsort(keys)
        starts, _ = runs(keys[order])
        sums = [
            downcast_counts(np.add.reduceat(v[order], starts, dtype=np.int64))
            for v in self.values
        ]
        return type(self)(
            self.words, self.left[order[starts]], self.right[order[starts]], sums
        )


@dataclass(frozen=True)
class Grid:
    """A ``side`` by ``side`` partitioner with one address per cell replica (see ``copies``)."""

    side: int
    copies: Mapping[int, int] = field(default_factory=dict)
    fan_out: int = FAN_OUT

    @property
    def cells(self) -> int:
        """The number of cells. An address (shuffle key) is ``cell + replica * cells``."""
        return self.side**2

    def count_parcels(self, texts_df: DataFrame) -> DataFrame:
        """Build payloads of per-batch bigram counts in training texts and in all texts."""

        def count_bigrams(batch: pa.RecordBatch) -> Bigrams:
            is_train = batch["trains"].to_numpy(zero_copy_only=False)
            return Bigrams.of_texts(
                batch["text"], is_train, np.ones_like(is_train)
            ).summed()

        return self._delivered(texts_df, count_bigrams)

    def token_parcels(self, texts_df: DataFrame) -> DataFrame:
        """Build payloads containing every bigram occurrence and its ``doc_id``."""
        return self._delivered(
            texts_df,
            lambda batch: Bigrams.of_texts(batch["text"], batch["doc_id"].to_numpy()),
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``address`` of its ``cell``."""
        bounds = [
            (cell, cell + (count - 1) * self.cells)
            for cell, count in self.copies.items()
        ]
        bounds = create_small_dataframe(
            df.sparkSession, bounds, {"cell": "long", "last": "long"}
        )
        addresses = F.sequence(
            "cell", F.nvl("last", "cell"), F.lit(self.cells).cast("long")
        )
        df = df.join(F.broadcast(bounds), "cell", "left")
        return df.withColumn("address", F.explode(addresses)).drop("last")

    def _delivered(
        self, df: DataFrame, extract: Callable[[pa.RecordBatch], Bigrams]
    ) -> DataFrame:
        """Route bigrams to cells, via cell ranges on large grids to avoid tiny payloads."""
        spans = [1]
        while spans[0] * self.fan_out < self.cells:
            spans.insert(0, spans[0] * self.fan_out)

        def partition_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_BATCH):
                yield self._dealt(extract(batch), spans[0])

        payloads_df = df.mapInArrow(partition_bigrams, _PAYLOAD_SCHEMA)
        for span in spans[1:]:
            payloads_df = self._relayed(payloads_df, span)
        return payloads_df

    def _relayed(self, payloads_df: DataFrame, span: int) -> DataFrame:
        def repartition_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_BATCH, "parcel"):
                yield self._dealt(Bigrams.of_parcels(batch["parcel"]), span)

        shuffled_df = payloads_df.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        return shuffled_df.mapInArrow(repartition_payloads, _PAYLOAD_SCHEMA)

    def _dealt(self, bigrams: Bigrams, span: int) -> pa.RecordBatch:
        """Build one payload per range of ``span`` cells, with a salted address in that range."""
        buckets = hash_to_partition(bigrams.words, self.side)
        addresses, payloads = [], []
        cells = buckets[bigrams.left] * self.side + buckets[bigrams.right]
        for range_id, indices in groups(cells // span):
            payloads.append(bigrams.take(indices).to_parcel())
            salt = xxhash.xxh3_64_intdigest(payloads[-1])
            replica = salt % self.copies.get(range_id, 1) if span == 1 else 0
            addresses.append(range_id * span + salt % span + replica * self.cells)
        return pa.record_batch({"address": addresses, "parcel": payloads})
