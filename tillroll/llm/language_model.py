"""Text scoring with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

The model stores every word and bigram of its training texts in distributed tables that are never
collected. Its probabilities are averaged over several Gibbs samples (seating arrangements).
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints
from tillroll.llm.gibbs import Prior, Sampler
from tillroll.llm.tasks import Store, get_column_type, working_tables
from tillroll.llm.token_blocks import (
    PartitionGrid,
    find,
    unpack_numbers,
    build_bigrams,
    build_token_blocks,
    unpack_bigrams,
)
from tillroll.sources.files import Location
from tillroll.sources.scratch import materialise

TOKENS_PER_CELL = 1_000_000
MIN_GRID_SIDE = 2
BASE_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata needed by every task. The parent restaurant's totals have one entry per Gibbs sample."""

    prior: Prior
    grid: PartitionGrid
    n_tokens: int
    n_words: int
    parent_customers: list[int]
    parent_tables: list[int]


@dataclass(frozen=True)
class LanguageModel:
    """A bigram model. Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token.

    Words are identified by a 64-bit hash. All out-of-vocabulary words are treated as one extra word.
    """

    summary: ModelSummary
    words: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prior: Prior | None = None,
        burn_in: int = 4,
        samples: int = 3,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, retaining ``samples`` Gibbs samples after ``burn_in`` sweeps.

        Null text is treated as empty, and rows are not deduplicated. Empty input produces a model with an
        empty vocabulary. The result does not depend on the order or partitioning of the rows.
        """
        if burn_in < 1 or samples < 1:
            raise ValueError("burn_in and samples must be at least 1")
        spark, prior = docs.sparkSession, prior or Prior()
        with working_tables(spark) as store:
            n_tokens, grid, vocabulary, bigrams = _count_ngrams(
                docs.select(lit(0).alias("doc_id"), "text"), store
            )
            n_words = vocabulary.agg(F.sum("n_words")).first()[0] or 0
            draws = list(
                Sampler(grid, prior, n_words, seed).samples(
                    bigrams, burn_in + samples, store
                )
            )[burn_in:]
            totals = [draw.parent_customers for draw in draws], [
                draw.parent_tables for draw in draws
            ]

            words = grid.by_part(vocabulary).cogroup(
                grid.by_part(_union_samples([draw.words for draw in draws]))
            )
            bigrams = grid.by_part(bigrams).cogroup(
                grid.by_part(_union_samples([draw.dishes for draw in draws]))
            )
            return cls(
                ModelSummary(prior, grid, n_tokens, n_words, *totals),
                materialise(
                    words.applyInArrow(
                        _build_word_stats,
                        "part int, hashes binary, n_words long, values binary",
                    )
                ),
                materialise(
                    bigrams.applyInArrow(
                        _build_bigram_stats,
                        "part int, contexts binary, words binary, values binary",
                    )
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row of ``docs``.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a
        unigram model with additive smoothing of 0.1. A null text consists of just the end token. IDs are
        passed through, so they may be null or duplicated. Other columns are ignored.
        """
        summary, grid = self.summary, self.summary.grid

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(summary, block, responses)

        with working_tables(docs.sparkSession) as store:
            with working_tables(docs.sparkSession) as store_temp:
                blocks = store(
                    grid.with_ids(store_temp(build_token_blocks(docs)), self.words)
                )
            words = grid.by_part(grid.sent_words(blocks)).cogroup(
                grid.by_part(self.words.drop("hashes"))
            )
            bigrams = grid.by_part(grid.sent_pairs(blocks).drop("counts")).cogroup(
                grid.by_part(self.pairs)
            )
            response_schema = "block long, part int, values binary, on_pairs boolean"
            responses = words.applyInArrow(_lookup_words, response_schema).union(
                bigrams.applyInArrow(_lookup_bigrams, response_schema)
            )
            schema = f"doc_id {get_column_type(docs, 'doc_id')}, n_tokens long, n_known long, base_score double, score double"
            scores = (
                blocks.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(score_block, schema)
            )
            return materialise(
                scores.withColumn(
                    "perplexity", F.pow(10, -col("score") / col("n_tokens"))
                )
            )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.words.write.parquet(f"{path}/words")
        self.pairs.write.parquet(f"{path}/pairs")
        Location(self.words.sparkSession, f"{path}/summary.json").publish_text(
            json.dumps(asdict(self.summary))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by a completed ``save`` call."""
        metadata = json.loads(Location(spark, f"{path}/summary.json").read_text())
        summary = ModelSummary(
            **metadata
            | {
                "prior": Prior(**metadata["prior"]),
                "grid": PartitionGrid(**metadata["grid"]),
            }
        )
        return cls(
            summary,
            spark.read.parquet(f"{path}/words"),
            spark.read.parquet(f"{path}/pairs"),
        )


def _count_ngrams(
    docs: DataFrame, store: Store
) -> tuple[int, PartitionGrid, DataFrame, DataFrame]:
    with working_tables(docs.sparkSession) as store_temp:
        blocks = store_temp(build_token_blocks(docs))
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        grid = PartitionGrid(
            max(MIN_GRID_SIDE, math.ceil(math.sqrt(n_tokens / TOKENS_PER_CELL)))
        )
        vocabulary = store(grid.count_words(blocks))
        return (
            n_tokens,
            grid,
            vocabulary,
            store(grid.count_pairs(store_temp(grid.with_ids(blocks, vocabulary)))),
        )


def _union_samples(seatings: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            df.withColumn("sample", lit(sample_id))
            for sample_id, df in enumerate(seatings)
        ],
    )


def _build_word_stats(shard: pa.Table, states: pa.Table) -> pa.Table:
    """Pack each word's count, followed by its context tables, parent customers and parent tables per sample."""
    counts = unpack_numbers(shard["counts"])
    values = np.column_stack(
        [
            counts,
            *unpack_numbers(states.sort_by("sample")["values"]).reshape(
                -1, len(counts), 3
            ),
        ]
    )
    return shard.select(["part", "hashes", "n_words"]).append_column(
        "values", pack_varints(values.ravel())
    )


def _build_bigram_stats(cell: pa.Table, seatings: pa.Table) -> pa.Table:
    """Pack each bigram's count and the number of its customers that joined an occupied table, summed over samples."""
    counts = unpack_numbers(cell["counts"])
    joined_counts = np.zeros_like(counts)
    joined_counts[counts > 1] = (
        counts[counts > 1]
        - unpack_numbers(seatings["values"]).reshape(len(seatings), -1)
    ).sum(axis=0)
    return cell.drop_columns("counts").append_column(
        "values", pack_varints(np.column_stack([counts, joined_counts]).ravel())
    )


def _lookup_words(asked: pa.Table, shard: pa.Table) -> pa.Table:
    ranks, offsets = unpack_varints(asked["ranks"])
    return _build_lookup_responses(
        asked,
        unpack_numbers(shard["values"]).reshape(shard["n_words"][0].as_py(), -1)[ranks],
        offsets,
        False,
    )


def _lookup_bigrams(asked: pa.Table, cell: pa.Table) -> pa.Table:
    keys, offsets = unpack_bigrams(asked)
    values = np.append(unpack_numbers(cell["values"]), [0, 0]).reshape(-1, 2)
    return _build_lookup_responses(
        asked, values[find(unpack_bigrams(cell)[0], keys)], offsets, True
    )


def _build_lookup_responses(
    asked: pa.Table, values: np.ndarray, offsets: np.ndarray, is_bigram: bool
) -> pa.Table:
    packed = pack_varints(values.ravel(), offsets * values.shape[1])
    responses = asked.select(["block", "part"]).append_column("values", packed)
    return responses.append_column("on_pairs", pa.repeat(is_bigram, len(asked)))


def _score_block(
    summary: ModelSummary, block: pa.Table, responses: pa.Table
) -> pa.Table:
    ids = unpack_numbers(block["ids"]) - 1
    bigrams = build_bigrams(block)
    n_samples = len(summary.parent_tables)
    responses = responses.sort_by("part")

    def unpack_responses(
        is_bigram: bool, request_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        values = np.zeros(shape)
        matching = responses.filter(responses["on_pairs"].to_numpy() == is_bigram)
        values[:, request_indices] = (
            unpack_numbers(matching["values"]).reshape(-1, shape[0]).T
        )
        return values

    counts, *states = unpack_responses(
        False, summary.grid.route_words(ids)[0], (1 + 3 * n_samples, len(ids))
    )
    bigram_counts, joined_counts = unpack_responses(
        True, summary.grid.route_pairs(ids, bigrams)[0], (2, len(bigrams.words))
    )

    prior = summary.prior
    vocab_size = summary.n_words + 1
    mass = bigram_counts - prior.discount * (bigram_counts - joined_counts / n_samples)
    for sample, (total_customers, total_tables) in enumerate(
        zip(summary.parent_customers, summary.parent_tables)
    ):
        context_tables, parent_customers, parent_tables = states[
            3 * sample : 3 * sample + 3
        ]
        uniform_mass = (
            prior.parent_strength + prior.parent_discount * total_tables
        ) / vocab_size
        parent_mass = (
            parent_customers - prior.parent_discount * parent_tables + uniform_mass
        )
        backoff_weight = (
            (prior.strength + prior.discount * context_tables)
            / (prior.parent_strength + total_customers)
            / n_samples
        )
        mass += backoff_weight[bigrams.contexts] * parent_mass[bigrams.words]

    base_scores = np.log10(
        (counts + BASE_PSEUDO_COUNT)
        / (summary.n_tokens + BASE_PSEUDO_COUNT * vocab_size)
    )
    bigram_metrics = {
        "n_known": (counts > 0).astype(np.int64)[bigrams.words],
        "base_score": base_scores[bigrams.words],
        "score": np.log10(mass / (prior.strength + counts)[bigrams.contexts]),
    }
    lengths = unpack_numbers(block["lengths"])
    sums = {
        name: np.add.reduceat(
            values[bigrams.at_token], lengths_to_offsets(lengths)[:-1]
        )
        for name, values in bigram_metrics.items()
    }
    return pa.table({"doc_id": block["doc_ids"][0].values, "n_tokens": lengths} | sums)
