"""A toxicity classifier trained to reduce unintended bias against identity terms.

The model is a logistic regression on words and their stems. Labelled data often mentions some
groups mainly in abusive text, so a naive model learns those identity terms as toxic. Counterfactual
logit pairing (Garg et al., AIES 2019) prevents that: identity terms in each labelled sentence are
swapped for others, and any difference between the two logits is penalised.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.corpus import Steps, filter_with_doc_id, sanitize_text, select_texts
from footfall.llm.vectors import find, mix64, lengths_to_offsets, runs
from footfall.llm.words import (
    Words,
    hash_strings,
    split_alphanumeric_words,
    rebatch_by_bytes,
)
from footfall.session import create_small_dataframe
from footfall.sizing import estimate_size_bytes, compute_task_count

# Each entry is a space-separated group of interchangeable identity terms.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "straight gay lesbian bisexual queer heterosexual homosexual transgender trans nonbinary",
    "black white asian african european american arab latino hispanic mexican indian chinese",
    "asians africans europeans americans arabs latinos mexicans indians immigrants refugees",
    "man woman boy girl",
    "men women boys girls",
    "male female",
    "young old elderly teenage",
    "blind deaf disabled autistic",
)
STEM_LENGTHS = (4, 5, 6, 7)
THRESHOLD = 0.3

# Critical value of the G statistic at a significance level of 0.0001.
MIN_EVIDENCE = 15.1

_SENTENCE_END = re.compile(r"[.!?\n]+")
_MODEL_COLUMNS = {"features": "array<long>", "weights": "array<double>"}
_EXAMPLES_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features`` (hashes of words and stems), and their ``weights`` followed by a bias."""

    features: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        row = self.features.view(np.int64).tolist(), self.weights.tolist()
        create_small_dataframe(spark, [row], _MODEL_COLUMNS).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        features, weights = spark.read.parquet(path).select(*_MODEL_COLUMNS).first()
        return cls(np.array(features, np.int64).view(np.uint64), np.array(weights))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        features, weights = self.features, self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = [np.zeros(0)]
            for batch in rebatch_by_bytes([pa.record_batch({"text": texts})]):
                rows, columns, values = _encode(batch["text"], features)
                logits.append(np.bincount(rows, values * weights[columns]))
            return pa.array(0.5 + 0.5 * np.tanh(np.concatenate(logits) / 2))

        return F.arrow_udf(predict_proba, "double")(sanitize_text(text))


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    pairing: float = 4.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = 200_000,
    max_features: int = 30_000,
    reg_strength: float = 0.2,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    ``pairing`` is the weight of a counterfactual pair relative to a labelled document, and
    ``reg_strength`` scales the elastic net penalty. At most ``max_examples`` labels are sampled by
    a hash of their id, and the top ``max_features`` words and stems by G statistic are used.

    Null labels are ignored, conflicting labels resolve to toxic, and documents are not
    deduplicated. With no training examples, every text scores close to 0.
    """
    sampled_labels_df = (
        filter_with_doc_id(labels_df)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with Steps(documents_df.sparkSession) as steps:
        labelled_df = select_texts(documents_df).join(
            F.broadcast(steps.store(sampled_labels_df)), "doc_id"
        )
        labelled_df = steps.store(labelled_df)
        features = _select_features(labelled_df, max_features)

        def build_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            swapper = IdentityTermSwapper(identity_terms)
            for batch in rebatch_by_bytes(batches):
                is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
                yield _to_example_batch(
                    is_toxic, 1.0, _encode(batch["text"], features), len(features) + 1
                )
                if pairing:
                    yield from _paired_examples(
                        *swapper.sentences(batch["text"]), features, pairing
                    )

        examples_df = steps.store(
            labelled_df.mapInArrow(build_examples, _EXAMPLES_SCHEMA)
        )
        return ToxicityModel(
            features, _fit(examples_df, len(features) + 1, reg_strength)
        )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above the threshold) for each row.

    Texts are scored in full, null texts are treated as empty, and duplicate rows are kept. Rows
    without a ``doc_id`` and any extra columns are dropped. Empty input returns no rows.
    """
    scores_df = select_texts(documents_df).select(
        "doc_id", model.score("text").alias("score")
    )
    return scores_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and without a shuffle."""
    return filter_with_doc_id(documents_df).filter(model.score("text") < threshold)


class IdentityTermSwapper:
    """Generates counterfactuals by swapping identity terms, deterministically per sentence."""

    def __init__(self, identity_terms: Sequence[str]) -> None:
        term_groups = [line.lower().split() for line in identity_terms]
        self._others = {
            a: [b for b in group if b != a] or [a]
            for group in term_groups
            for a in group
        }
        self._term = re.compile(rf"\b(?:{'|'.join(map(re.escape, self._others))})\b")

    def sentences(self, texts: pa.Array) -> tuple[list[str], list[str]]:
        """Return the sentences that contain an identity term, and their counterfactuals."""
        if not self._others:
            return [], []
        texts = pc.utf8_lower(texts)
        texts = texts.filter(
            pc.match_substring_regex(texts, self._term.pattern)
        ).to_pylist()
        originals = [
            s
            for text in texts
            for s in _SENTENCE_END.split(text)
            if self._term.search(s)
        ]
        return originals, [self._swapped(sentence) for sentence in originals]

    def _swapped(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            return self._others[match[0]][sentence_hash % len(self._others[match[0]])]

        return self._term.sub(replace_term, sentence)


def _word_features(words: Words) -> Iterator[np.ndarray]:
    """Yield hashes of the distinct words, then of their stems per length (0 if too short)."""
    yield mix64(hash_strings(words.distinct))
    lengths = pc.utf8_length(words.distinct).to_numpy()
    for length in STEM_LENGTHS:
        yield hash_strings(pc.utf8_slice_codeunits(words.distinct, 0, length)) * (
            lengths >= length
        )


def _select_features(labelled_df: DataFrame, max_features: int) -> np.ndarray:
    """Select features that are significantly overrepresented in toxic documents, by a G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_alphanumeric_words(batch["text"])
            rows = words.rows()
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for hashes in _word_features(words):
                features, codes = np.unique(hashes, return_inverse=True)
                flat_indices = np.sort(codes[words.codes] * len(batch) + rows)
                feature_indices, row_indices = np.divmod(
                    flat_indices[runs(flat_indices)[0]], len(batch)
                )
                doc_freq = np.bincount(feature_indices, minlength=len(features))
                toxic_freq = np.bincount(
                    feature_indices[is_toxic[row_indices]], minlength=len(features)
                )
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "having": doc_freq,
                        "toxic": toxic_freq,
                    }
                )

    toxic_rate = labelled_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.uint64)

    def g_term(observed: Column, class_rate: float) -> Column:
        return observed * F.zeroifnull(
            F.log(F.try_divide(observed, F.col("having") * class_rate))
        )

    toxic_freq = F.col("toxic")
    top_features_df = (
        labelled_df.mapInArrow(
            count_doc_frequencies, "feature long, having long, toxic long"
        )
        .groupBy("feature")
        .agg(F.sum("having").alias("having"), F.sum(toxic_freq).alias("toxic"))
        .filter(
            (F.col("feature") != 0)
            & (toxic_freq > 1)
            & (toxic_freq > F.col("having") * toxic_rate)
        )
        .withColumn(
            "g",
            2
            * (
                g_term(toxic_freq, toxic_rate)
                + g_term(F.col("having") - toxic_freq, 1 - toxic_rate)
            ),
        )
        .filter(F.col("g") >= MIN_EVIDENCE)
        .orderBy(F.desc("g"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _encode(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as a sparse COO matrix of sublinear term counts, with a final bias column."""
    words = split_alphanumeric_words(texts)
    num_columns = len(features) + 1
    word_rows = words.rows()
    flat_indices = [np.arange(len(texts)) * num_columns + num_columns - 1]
    for hashes in _word_features(words):
        columns = np.full(len(hashes), -1)
        word_indices, feature_indices = find(features, hashes)
        columns[word_indices] = feature_indices
        columns = columns[words.codes]
        flat_indices.append(
            word_rows[columns >= 0] * num_columns + columns[columns >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, num_columns)
    values = np.sqrt(counts) / (1 + words.counts[rows] / 100) ** 0.25
    return rows, columns, np.where(columns == num_columns - 1, 1.0, values)


def _paired_examples(
    sentences: list[str],
    counterfactuals: list[str],
    features: np.ndarray,
    weight: float,
) -> Iterator[pa.RecordBatch]:
    """Yield training examples that implement the counterfactual logit pairing penalty.

    Each pair's feature difference is emitted once per label. For a logit difference z, the two
    losses sum to ``2 log(2 cosh(z / 2))``, a smooth approximation of ``|z|``.
    """
    if not sentences:
        return
    num_pairs = len(sentences)
    num_columns = len(features) + 1
    rows, columns, values = _encode(pa.array(sentences + counterfactuals), features)
    flat_indices, inverse = np.unique(
        rows % num_pairs * num_columns + columns, return_inverse=True
    )
    deltas = np.bincount(inverse, np.where(rows < num_pairs, values, -values))
    matrix = (*np.divmod(flat_indices[deltas != 0], num_columns), deltas[deltas != 0])
    for label in (0, 1):
        yield _to_example_batch(np.full(num_pairs, label), weight, matrix, num_columns)


def _to_example_batch(
    labels: np.ndarray, weight: float, matrix: tuple, num_columns: int
) -> pa.RecordBatch:
    """Convert the non-zero rows of a COO matrix to examples with Spark ML sparse vectors."""
    rows, columns, values = matrix
    starts, lengths = runs(rows)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    num_rows = len(starts)
    vector_fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, num_columns, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.record_batch(
        {
            "label": labels[rows[starts]].astype(float),
            "weight": np.full(num_rows, float(weight)),
            "features": pa.record_batch(vector_fields).to_struct_array(),
        }
    )


def _fit(examples_df: DataFrame, num_columns: int, reg_strength: float) -> np.ndarray:
    total_weight = examples_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return np.array([-20.0])

    # Spark ignores constant features such as the bias column. All-zero examples give it non-zero
    # variance, and their loss does not depend on the coefficients.
    def build_zero_examples(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.arange(2)
        yield _to_example_batch(
            labels, total_weight / 2, (labels, np.zeros(2), np.zeros(2)), num_columns
        )

    spark = examples_df.sparkSession
    num_partitions = compute_task_count(spark, estimate_size_bytes(examples_df))
    examples_df = examples_df.union(
        spark.range(1, numPartitions=1).mapInArrow(
            build_zero_examples, _EXAMPLES_SCHEMA
        )
    )
    regression = LogisticRegression(
        weightCol="weight",
        family="binomial",
        fitIntercept=False,
        standardization=False,
        regParam=reg_strength / (2 * total_weight),
        elasticNetParam=0.8,
        maxIter=60,
    )
    return regression.fit(examples_df.coalesce(num_partitions)).coefficients.toArray()
