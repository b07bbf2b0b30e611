"""Five-stage pipeline that turns raw documents into token shards for training.

Each stage takes the Spark session, the previous stage's output and the data directory, which
contains ``labels`` and ``benchmark``. Its output is materialized as Parquet before the next stage
reads it. Every stage except the last preserves the input schema.

All stages process texts without truncation, treat null text as empty, drop rows without a
``doc_id``, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import Steps
from footfall.llm.decontamination import drop_leaks
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.jobs import cycled_weights, export_tokens, read_documents, read_table
from footfall.llm.mixing import mix_sources
from footfall.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null labels are ignored. Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    The lowest ``doc_id`` is kept, once even if its row is duplicated. Blank texts never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and very short items never match. Rows sharing a ``doc_id`` are kept or dropped together.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    Null is treated as a separate source. Upsampled rows are exact copies with the same ``doc_id``.
    """
    return mix_sources(docs, cycled_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mixed corpus, including duplicates, as token shards and report their contents.

    An empty text is encoded as just the end token. Duplicate rows are written consecutively.
    """
    return export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the final stage's report."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Steps(spark) as steps:
        for _, stage in filter_stages:
            previous_docs, docs = docs, steps.store(stage(spark, docs, sf_dir))
            steps.release(previous_docs)
        return steps.keep(final_stage(spark, docs, sf_dir))
