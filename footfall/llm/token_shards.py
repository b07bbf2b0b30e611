"""Tokenize a corpus and store its token ids in plane files, ordered by ``doc_id``.

The output folder contains ``planes/`` with one file per shard, the Parquet table ``documents`` with
each document's offset in its file, and the Parquet table ``shards`` with each file's global offset.
Each task attempt writes a uniquely named file, and the tables reference only the attempt that Spark
commits, so executor loss and speculative execution cannot corrupt a shard.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.corpus import select_texts, write_table
from footfall.llm.plane_files import Layout, PlaneFile, write_plane_file
from footfall.llm.vectors import lengths_to_offsets, ranges
from footfall.llm.words import release_memory, rebatch_by_bytes, split_words
from footfall.operators.joins import lookup
from footfall.session import collect_scalar
from footfall.sizing import compute_task_count

MAX_REMEMBERED_WORDS = 2_000_000

_TEXT_BYTES_PER_STORED_BYTE = 2
_SPLIT_BATCH_BYTES = 4 << 20
_ENCODE_BATCH_SIZE = 64 << 10
_IDS_PER_BATCH = 1 << 20
_DOCUMENTS_SCHEMA = "doc_id long, shard long, file string, offset long, n_tokens long"
_SHARDS_SCHEMA = "shard long, file string, n_documents long, n_ids long, first_id long"
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    plane_bits: int = 8,
    chunk_ids: int = Layout.chunk_ids,
    shards: int | None = None,
) -> None:
    """Encode each text without special tokens, append ``eos_id``, and write to a new ``folder``.

    ``tokenizer_file`` is a Hugging Face tokenizers JSON file. Set ``by_word`` if the tokenizer
    discards whitespace and encodes each word independently. Word encodings are then cached per
    shard, which is several times faster and produces the same ids.

    A null or empty text encodes to only ``eos_id``. Duplicate rows are kept and written adjacently;
    different texts sharing a ``doc_id`` are ordered by hash. Texts are not truncated. Rows without
    a ``doc_id`` and extra columns are ignored, and empty input produces no shards.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_bits = max(eos_id, 1, *tokenizer.get_vocab().values()).bit_length()
    layout = Layout(chunk_ids, id_bits, plane_bits)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    folder = _qualify_path(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches, _SPLIT_BATCH_BYTES)
        if (first_batch := next(rebatched, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        doc_lengths = []
        file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.planes"

        def encode_batches() -> Iterator[np.ndarray]:
            encoder = Encoder(tokenizer_broadcast.value)
            for batch in chain([first_batch], rebatched):
                ids, offsets = (encoder.by_word if by_word else encoder.whole)(
                    batch["text"]
                )
                doc_lengths.append(
                    (batch["doc_id"].to_numpy().copy(), np.diff(offsets) + 1)
                )
                yield np.insert(ids, offsets[1:], eos_id)

        write_plane_file(f"{folder}/planes/{file_name}", encode_batches(), layout)
        release_memory()
        doc_ids, token_counts = map(np.concatenate, zip(*doc_lengths, strict=True))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "shard": np.full(len(token_counts), shard_id),
                "file": pa.repeat(file_name, len(token_counts)),
                "offset": lengths_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
            }
        )

    if shards is None:
        total_bytes = collect_scalar(texts, F.sum(F.octet_length("text") + 8)) or 0
        shards = compute_task_count(spark, total_bytes // _TEXT_BYTES_PER_STORED_BYTE)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_table(
        sorted_df.mapInArrow(write_shard, _DOCUMENTS_SCHEMA), f"{folder}/documents"
    )
    (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{folder}/documents")
        .groupBy("shard", "file")
        .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_ids"))
        .withColumn(
            "first_id", F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
        )
        .write.parquet(f"{folder}/shards")
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    unsigned 32-bit integers and includes the EOS id.
    """
    folder = _qualify_path(spark, folder)
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    doc_index = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    doc_index = lookup(doc_index, shards.select("shard", "first_id"), ["shard"]).select(
        "doc_id",
        (F.col("first_id") + F.col("offset")).alias("start"),
        "n_tokens",
        "file",
        "offset",
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_rows in groupby(rows, itemgetter("file")):
            with PlaneFile(f"{folder}/planes/{file_name}") as reader:
                for _, group in groupby(
                    file_rows, lambda row: row["offset"] // _IDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(
                        [_with_ids(reader, **row) for row in group]
                    )

    num_partitions = max(1, shards.count())
    sorted_df = doc_index.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_ids(reader: PlaneFile, /, file: str, offset: int, **row: int) -> dict:
    return row | {
        "ids": reader.read(offset, offset + row["n_tokens"]).astype("<u4").tobytes()
    }


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI so Python and Spark resolve the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


class Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known = _KNOWN_WORDS_SCHEMA.empty_table()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text by passing it to the tokenizer unchanged."""
        parts, counts = [np.zeros(0, np.uint32)], []
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], _ENCODE_BATCH_SIZE
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(parts), lengths_to_offsets(np.array(counts, np.int64))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text by concatenating the token ids of its words."""
        words = split_words(texts)
        ids = self._ids_of(words.distinct.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the given distinct words.

        Cache misses are encoded and appended to the cache without copying existing entries.
        """
        if len(self._known) > MAX_REMEMBERED_WORDS:
            self._known = _KNOWN_WORDS_SCHEMA.empty_table()
        indices = pc.index_in(self._known["word"], words)
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        misses = words.take(miss_idx)
        ids, offsets = self.whole(misses)
        new_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        if len(misses):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": misses, "ids": new_ids})]
            )
        return all_ids.take(np.argsort(np.append(hit_idx, miss_idx)))
