"""Predefined jobs for a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents and returns per-document results.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import filter_with_doc_id
from footfall.llm.decontamination import find_leaks
from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.mentions import DISCOVERED_KIND, SEED_KINDS
from footfall.llm.mixing import plan_mix
from footfall.llm.personal_data import find_personal_data
from footfall.llm.pitman_yor import score_documents
from footfall.llm.secrets import BASE_DETECTORS, LOOSE_DETECTORS, find_secrets
from footfall.llm.token_shards import read_token_shards, write_token_shards
from footfall.llm.toxicity import score_toxicity, train_toxicity
from footfall.operators.ordered import with_row_number
from footfall.sizing import spread
from footfall.sources.inputs import input_path
from footfall.sources.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it is small."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by ``doc_id`` CRC32."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, with counts of likely live ones and copied examples.

    Each document is treated as a repository, and its source as the owner.
    """
    documents = read_documents(spark, data_dir)
    return _span_report(
        documents,
        find_secrets(documents, repository="doc_id", owner="source"),
        [detector.kind for detector in BASE_DETECTORS],
        [detector.kind for detector in LOOSE_DETECTORS],
        n_live=F.col("verdict") == "live",
        n_example=F.col("verdict") == "example",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: strict-format matches and identifiers discovered from context."""
    documents = read_documents(spark, data_dir)
    spans = find_personal_data(documents).spans
    is_discovered = F.col("kind") == DISCOVERED_KIND
    return _span_report(
        documents, spans, SEED_KINDS, [DISCOVERED_KIND], n_discovered=is_discovered
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document sample counts, splitting the total word count by cycled source weights."""
    documents = read_documents(spark, data_dir)
    return plan_mix(documents, cycled_weights(documents))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group and link count at Jaccard threshold 0.9 on 3-word shingles."""
    documents = read_documents(spark, data_dir)
    return near_duplicate_groups(
        documents, shingle_words=3, threshold=0.9, count_links=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability and perplexity, holding out a tenth from training."""
    held_out = in_fold(0, 10)
    scores = score_documents(read_documents(spark, data_dir), trains=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents that contain a benchmark item, with the matched item and its alignment."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return a per-document summary of the output."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def cycled_weights(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = filter_with_doc_id(documents).select("source").distinct()
    numbered = with_row_number(sources, "place", [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit(list(weights)), ((F.col("place") - 1) % len(weights)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``, and ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(documents, output_dir, tokenizer_file, END_ID, by_word=True)
    written = read_token_shards(spark, output_dir)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _span_report(
    documents: DataFrame,
    spans: DataFrame,
    base_kinds: Sequence[str],
    extra_kinds: Sequence[str],
    **extra_counts: Column,
) -> DataFrame:
    """Report per document the counts and digest of base-kind spans, plus all spans as a string."""
    rank = F.array_position(F.lit([*base_kinds, *extra_kinds]), F.col("kind")).alias(
        "rank"
    )
    base_counts = {f"n_{kind}": F.col("kind") == kind for kind in base_kinds}
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", rank, "end", "kind"))).alias(
            "found"
        ),
        *(
            F.count_if(cond).alias(name)
            for name, cond in (base_counts | extra_counts).items()
        ),
    )

    def format_spans(array: Column) -> Column:
        parts = F.transform(
            array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", parts)

    base_spans = F.filter("found", lambda span: span["rank"] <= len(base_kinds))
    return (
        filter_with_doc_id(documents)
        .select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(F.zeroifnull(name).alias(name) for name in base_counts),
            F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(F.col("found")).alias("spans"),
            *(F.zeroifnull(name).alias(name) for name in extra_counts),
        )
    )
