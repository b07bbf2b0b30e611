"""Score texts with a hierarchical Pitman-Yor language model (Teh, ACL 2006).

In the Chinese restaurant representation, each context word has a restaurant for the words that
follow it. Each of its tables is a customer in the shared root restaurant, which backs off to a
uniform distribution over the vocabulary plus one unknown word. Seating arrangements are drawn by
Gibbs sampling, and a text's probability is the product of predictive probabilities averaged over
the final sweeps.

Counts are never pruned, and nothing that grows with the corpus is collected to the driver. Bigrams
are partitioned into the cells of a :class:`Grid`, and words into the same number of blocks. In each
sweep, every cell resamples its bigram table counts given the previous sweep's totals. The blocks
then aggregate those counts, resample the root and send the results back to the cells.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.bigram_grid import Bigrams, Grid
from footfall.llm.corpus import Steps, select_texts
from footfall.llm.seating import Restaurants
from footfall.llm.vectors import (
    groups,
    mix64,
    lengths_to_offsets,
    pack,
    hash_to_partition,
    runs,
    sum_by,
    unpack,
)
from footfall.llm.words import rebatch_by_bytes
from footfall.session import collect_scalar

TEXT_BYTES_PER_CELL = 24 << 20
BASE_SMOOTHING = 0.1

# Sum log probabilities as fixed-point integers so the result does not depend on the order.
_UNITS_PER_DECADE = 2.0**30
_AGGREGATION_BATCH_BYTES = 2 << 20
_MESSAGES_SCHEMA = "cell long, block long, data binary"
_STATE_SCHEMA = (
    f"{_MESSAGES_SCHEMA}, tokens long, vocabulary long, customers long, tables long"
)
_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base", "model"]
_PARTIAL_SCORES_SCHEMA = pa.schema({"home": pa.int64(), "parcel": pa.binary()})


class _Totals(NamedTuple):
    """Training token count, vocabulary size, and the root's customer and table counts."""

    tokens: int
    vocabulary: int
    customers: int
    tables: int


@dataclass(frozen=True)
class SamplerConfig:
    """Hyperparameters for both model levels, and the numbers of burn-in and sampling sweeps."""

    contexts: Restaurants = Restaurants(discount=0.9, strength=50.0)
    root: Restaurants = Restaurants(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


def score_documents(
    documents: DataFrame,
    trains: Column | bool = True,
    sampler: SamplerConfig = SamplerConfig(),
    grid: Grid | None = None,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score all rows.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the log10 probability under an add-0.1 unigram baseline), the
    model's log10 probability ``score`` and its ``perplexity``. Results are deterministic.

    A null or blank text contains only the end-of-text token. Rows where ``trains`` is null are
    scored but not trained on. Rows with the same ``doc_id`` are scored as separate texts and summed
    into one output row. Without training rows, every token is the unknown word, which then has
    probability 1. Texts are never truncated. Rows with a null ``doc_id`` are dropped, extra columns
    are ignored, and empty input produces an empty result.
    """
    texts = select_texts(documents, trains=F.coalesce(F.lit(trains), F.lit(False)))
    grid = grid or _choose_grid(texts)
    with Steps(documents.sparkSession) as steps:
        payloads = grid.count_parcels(texts).groupBy("address")
        cells = steps.store(
            payloads.applyInArrow(_merge, "cell long, tokens long, data binary")
        )
        states, totals = [], []
        for iteration in range(1 + sampler.burn_in + sampler.samples):
            sweep = _GibbsSweep(
                sampler, grid.cells, iteration, totals[-1] if totals else None
            )
            states.append(steps.store(sweep.run(cells, states[-1] if states else None)))
            totals_df = states[-1].agg(
                *(F.zeroifnull(F.sum(name)) for name in _Totals._fields)
            )
            totals.append(_Totals(*totals_df.first()))
            steps.release(*states[: -sampler.samples])
        post_burn_in = slice(-sampler.samples, None)
        return steps.keep(
            _compute_scores(
                texts, cells, states[post_burn_in], totals[post_burn_in], sampler, grid
            )
        )


def _choose_grid(texts: DataFrame) -> Grid:
    total_bytes = collect_scalar(texts, F.sum(F.octet_length("text") + 1)) or 0
    return Grid(max(3, math.ceil(math.sqrt(total_bytes / TEXT_BYTES_PER_CELL))))


def _merge(parcels: pa.Table) -> pa.Table:
    bigrams = Bigrams.of_parcels(parcels["parcel"]).summed()
    train_counts, total_counts = bigrams.values
    data = bigrams._replace(values=[train_counts]).to_parcel()
    return pa.table(
        {"cell": parcels["address"][:1], "tokens": [total_counts.sum()], "data": [data]}
    )


class _Seating(NamedTuple):
    """A cell's state after a sweep: ``tables`` is per bigram, and the other fields are per word."""

    tables: np.ndarray
    counts: np.ndarray
    context_tables: np.ndarray
    root_probabilities: np.ndarray

    @classmethod
    def read(cls, state: pa.Table, totals: _Totals, root: Restaurants) -> "_Seating":
        cell_data, *block_data = (
            unpack(data.as_py()) for data in state.sort_by("block")["data"]
        )
        counts, context_tables, customers, tables = map(
            np.concatenate, zip(*block_data, strict=True)
        )
        uniform_prob = 1 / (totals.vocabulary + 1)
        root_probs = root.predict(
            customers, tables, totals.customers, totals.tables, uniform_prob
        )
        return cls(*cell_data, counts, context_tables, root_probs)


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Without ``previous`` totals, initializes one table per training bigram."""

    sampler: SamplerConfig
    blocks: int
    number: int
    previous: _Totals | None

    def run(self, cells: DataFrame, state: DataFrame | None) -> DataFrame:
        def initialize_cell(cell: pa.Table) -> pa.Table:
            return self._reseat_cell(cell, None)

        def resample_cell(cell: pa.Table, cell_state: pa.Table) -> pa.Table:
            return self._reseat_cell(cell, cell_state)

        def resample_block(messages: pa.Table) -> pa.Table:
            return self._reseat_block(messages)

        if state is None:
            messages = cells.groupBy("cell").applyInArrow(
                initialize_cell, _MESSAGES_SCHEMA
            )
        else:
            cogrouped = cells.groupBy("cell").cogroup(state.groupBy("cell"))
            messages = cogrouped.applyInArrow(resample_cell, _MESSAGES_SCHEMA)
        return messages.groupBy("block").applyInArrow(resample_block, _STATE_SCHEMA)

    def _random(self, level: int, partition_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampler.seed, self.number, level, partition_id]
        )

    def _reseat_cell(self, cell: pa.Table, state: pa.Table | None) -> pa.Table:
        """Return the cell's new table counts (under a unique negative block ID) and block sums."""
        cell_id = cell["cell"][0].as_py()
        bigrams = Bigrams.of_parcel(cell["data"][0].as_py())
        (customers,) = bigrams.values
        tables = np.minimum(customers, 1)
        if state is not None:
            prev_seating = _Seating.read(state, self.previous, self.sampler.root)
            repeated_indices = np.flatnonzero(customers > 1)
            tables[repeated_indices] = self.sampler.contexts.reseat(
                customers[repeated_indices].astype(np.int64),
                prev_seating.context_tables[bigrams.left[repeated_indices]]
                - prev_seating.tables[repeated_indices],
                prev_seating.root_probabilities[bigrams.right[repeated_indices]],
                self._random(1, cell_id),
            )
        sum_inputs = [
            (bigrams.right, customers),
            (bigrams.left, tables),
            (bigrams.right, tables),
        ]
        columns = [
            bigrams.words,
            *(sum_by(*args, len(bigrams.words)) for args in sum_inputs),
        ]
        block_ids = hash_to_partition(bigrams.words, self.blocks)
        starts, _ = runs(block_ids)
        data = [
            pack(*parts) for parts in zip(*(np.split(c, starts[1:]) for c in columns))
        ]
        return pa.table(
            {
                "cell": [cell_id] * (len(data) + 1),
                "block": [-1 - cell_id, *block_ids[starts].tolist()],
                "data": [pack(tables), *data],
            }
        )

    def _reseat_block(self, messages: pa.Table) -> pa.Table:
        """Return updated per-word totals for each cell; only the first row has the block totals."""
        block_id, data = messages["block"][0].as_py(), messages["data"].to_pylist()
        totals = _Totals(0, 0, 0, 0)
        if block_id >= 0:
            words_by_cell, *sums = zip(*map(unpack, data), strict=True)
            words, word_indices = np.unique(
                np.concatenate(words_by_cell), return_inverse=True
            )
            columns = [
                sum_by(word_indices, np.concatenate(parts), len(words))
                for parts in sums
            ]
            counts, _, customers = columns
            tables = np.minimum(customers, 1)
            if self.previous:
                tables[:] = self.sampler.root.reseat(
                    customers.astype(np.int64),
                    self.previous.tables - 1,
                    1 / (self.previous.vocabulary + 1),
                    self._random(0, block_id),
                )
            indices_by_cell = np.split(
                word_indices,
                lengths_to_offsets([len(part) for part in words_by_cell])[1:-1],
            )
            data = [
                pack(*(column[rows] for column in (*columns, tables)))
                for rows in indices_by_cell
            ]
            totals = _Totals(
                counts.sum(), (counts > 0).sum(), customers.sum(), tables.sum()
            )
        sums = {
            name: [int(n)] + [0] * (len(data) - 1)
            for name, n in totals._asdict().items()
        }
        return pa.table(
            {"cell": messages["cell"], "block": messages["block"], "data": data} | sums
        )


def _compute_scores(
    texts: DataFrame,
    cells: DataFrame,
    states: Sequence[DataFrame],
    totals: Sequence[_Totals],
    sampler: SamplerConfig,
    grid: Grid,
) -> DataFrame:
    """Score each token in its cell, replicating cells skewed by very frequent bigrams."""
    tokens_per_replica = 2 * (collect_scalar(cells, F.sum("tokens")) or 1) / grid.cells
    replica_counts = cells.select(
        "cell", F.ceil(F.col("tokens") / tokens_per_replica).alias("copies")
    )
    grid = replace(grid, copies=dict(replica_counts.filter("copies > 1").collect()))
    samples = [
        state.select("cell", "block", "data", F.lit(n))
        for n, state in enumerate(states)
    ]
    counts = cells.select(
        "cell", F.lit(0).alias("block"), "data", F.lit(-1).alias("sample")
    )
    model = grid.addressed(reduce(DataFrame.union, samples, counts))

    def score_cell(tokens: pa.Table, cell_model: pa.Table) -> pa.Table:
        """Return the cell's partial document scores, one payload per ``doc_id`` hash partition."""
        parts = list(_score_payloads(tokens["parcel"], cell_model, totals, sampler))
        partial_scores = np.concatenate(
            [np.zeros((len(_SCORE_COLUMNS), 0), np.int64), *parts], axis=1
        )
        hashed_ids = mix64(partial_scores[0].view(np.uint64))
        rows_by_partition = dict(
            groups(hash_to_partition(hashed_ids, min(grid.cells, grid.fan_out)))
        )
        payloads = [
            pack(*partial_scores[:, rows]) for rows in rows_by_partition.values()
        ]
        return pa.table(
            [list(rows_by_partition), payloads], schema=_PARTIAL_SCORES_SCHEMA
        )

    def sum_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _AGGREGATION_BATCH_BYTES, "parcel"):
            partial_scores = np.concatenate(
                [unpack(p.as_py()) for p in batch["parcel"]], axis=1
            )
            doc_ids, *metrics = partial_scores[:, np.argsort(partial_scores[0])]
            starts, _ = runs(doc_ids)
            sums = [np.add.reduceat(metric, starts) for metric in metrics]
            yield pa.record_batch([doc_ids[starts], *sums], names=_SCORE_COLUMNS)

    def sum_log10_probs(name: str) -> Column:
        return F.sum(name) / -_UNITS_PER_DECADE

    return (
        grid.token_parcels(texts)
        .groupBy("address")
        .cogroup(model.groupBy("address"))
        .applyInArrow(score_cell, "home long, parcel binary")
        .hint("rebalance", "home")
        .sortWithinPartitions("home")
        .mapInArrow(
            sum_partial_scores, ", ".join(f"{name} long" for name in _SCORE_COLUMNS)
        )
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(totals[-1].tokens).cast("long").alias("train_tokens"),
            sum_log10_probs("base").alias("base_score"),
            sum_log10_probs("model").alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def _score_payloads(
    parcels: pa.ChunkedArray,
    cell_model: pa.Table,
    totals: Sequence[_Totals],
    sampler: SamplerConfig,
) -> Iterator[np.ndarray]:
    """Yield each payload's doc IDs, total and known token counts, and base and model surprisal."""

    def select_sample(sample: int) -> pa.Table:
        return cell_model.filter(pc.equal(cell_model["sample"], sample))

    def to_fixed_point_surprisal(probs: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probs) * -_UNITS_PER_DECADE).astype(np.int64)

    bigrams = Bigrams.of_parcel(select_sample(-1)["data"][0].as_py())
    prob_sums = np.zeros(len(bigrams.left))
    for sample, sample_totals in enumerate(totals):
        seating = _Seating.read(select_sample(sample), sample_totals, sampler.root)
        context_totals = (
            seating.counts[bigrams.left],
            seating.context_tables[bigrams.left],
        )
        root_probs = seating.root_probabilities[bigrams.right]
        prob_sums += sampler.contexts.predict(
            *bigrams.values, seating.tables, *context_totals, root_probs
        )
    smoothed_total = sample_totals.tokens + BASE_SMOOTHING * (
        sample_totals.vocabulary + 1
    )
    unigram_surprisal = to_fixed_point_surprisal(
        (seating.counts + BASE_SMOOTHING) / smoothed_total
    )
    bigram_surprisal = to_fixed_point_surprisal(prob_sums / len(totals))
    bigram_keys = bigrams.keys()
    for payload in parcels:
        tokens = Bigrams.of_parcel(payload.as_py())
        word_indices = np.searchsorted(bigrams.words, tokens.words)
        tokens = tokens._replace(
            left=word_indices[tokens.left], right=word_indices[tokens.right]
        )
        (doc_ids,), bigram_indices = tokens.values, np.searchsorted(
            bigram_keys, tokens.keys()
        )
        starts, lengths = runs(doc_ids)
        metrics = (
            seating.counts[tokens.right] > 0,
            unigram_surprisal[tokens.right],
            bigram_surprisal[bigram_indices],
        )
        sums = (np.add.reduceat(metric, starts, dtype=np.int64) for metric in metrics)
        yield np.stack([doc_ids[starts], lengths, *sums])
