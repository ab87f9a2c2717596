"""A parallel, blocked Gibbs sampler for a two-level Pitman-Yor process (Chinese restaurant franchise).

Each context has a restaurant, and each of its tables contributes one customer to the shared parent.
Given the parent's word probabilities and one auxiliary gamma variable per restaurant, all dishes
(context-word pairs) are independent. A sweep therefore has two distributed steps: the grid cells
resample and report their dishes' table counts, then the shards resample the parent's table counts,
the word probabilities and the gamma variables. A dish with one customer always has exactly one
table, so it is reported only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.llm.arrays import (
    factorise,
    pack,
    pack_varints,
    run_offsets,
    unpack,
    unpack_varints,
)
from tillroll.llm.seating import sample_table_counts
from tillroll.llm.tasks import Store
from tillroll.llm.token_blocks import (
    PartitionGrid,
    map_rows,
    unpack_numbers,
    pack_bigrams,
    unpack_bigrams,
)

# A sweep shuffles about a tenth of the bigram counts, so use fewer tasks to avoid writing many small files.
SWEEP_TASK_SHARE = 0.125

# Message topics: table counts by context, table counts by word, a cell's seating, and a shard's state.
_CONTEXT, _WORD, _SEATING, _STATE = range(4)
_NO_SENDER = -1
_MESSAGE_SCHEMA = "sender int, part int, topic int, ranks binary, values binary"
_TOTALS_FIELDS = {"customers": "long", "tables": "long", "weight": "double"}


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor discount and strength parameters for the context restaurants and their parent."""

    discount: float = 0.75
    strength: float = 1.0
    parent_discount: float = 0.75
    parent_strength: float = 100.0

    def __post_init__(self):
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        if not discounts_valid or min(self.strength, self.parent_strength) <= 0:
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )


@dataclass(frozen=True)
class Sample:
    """A sampled seating arrangement. Both DataFrames have one row of packed ``values`` per ``part``.

    ``dishes`` holds the table count of each dish with multiple customers. ``words`` holds three values per
    word: the table count of its own restaurant, and its customer and table counts in the parent.
    """

    dishes: DataFrame
    words: DataFrame
    parent_customers: int
    parent_tables: int


@dataclass(frozen=True)
class Sampler:
    """A Gibbs sampler that is deterministic given the counts and seed, even across task retries and clusters."""

    grid: PartitionGrid
    prior: Prior
    n_words: int
    seed: int

    def samples(
        self, bigram_counts: DataFrame, n_sweeps: int, store: Store
    ) -> Iterator[Sample]:
        """Yield the seating arrangement after each sweep over ``bigram_counts``."""
        singletons = self.by_part(
            map_rows(bigram_counts, self._report_singles, _MESSAGE_SCHEMA)
        )
        singletons = store(singletons.applyInArrow(_merge_reports, _MESSAGE_SCHEMA))
        multi_customer_dishes = store(
            map_rows(
                bigram_counts,
                _filter_multi_customer_dishes,
                bigram_counts.schema.toDDL(),
            )
        )
        weights = singletons.limit(0)
        totals = {"tables": self.n_words, "weight": 1.0}

        for sweep in range(n_sweeps):
            cells = self.by_part(multi_customer_dishes).cogroup(self.by_part(weights))
            reports = store(
                cells.applyInArrow(
                    self._dish_step(sweep, totals["weight"]), _MESSAGE_SCHEMA
                )
            )
            shards = self.by_part(
                reports.filter(col("topic") != _SEATING).union(singletons)
            )
            schema = ", ".join(
                [
                    _MESSAGE_SCHEMA,
                    *(f"{name} {dtype}" for name, dtype in _TOTALS_FIELDS.items()),
                ]
            )
            replies = store(
                shards.applyInArrow(self._parent_step(sweep, totals["tables"]), schema)
            )

            weights = replies.filter(col("topic") != _STATE).select(singletons.columns)
            totals = replies.agg(
                *[coalesce(F.sum(name), lit(0)).alias(name) for name in _TOTALS_FIELDS]
            ).first()
            dishes = reports.filter(col("topic") == _SEATING)
            words = replies.filter(col("topic") == _STATE)
            yield Sample(
                dishes["part", "values"],
                words["part", "values"],
                totals["customers"],
                totals["tables"],
            )

    def by_part(self, df: DataFrame) -> GroupedData:
        """Group the rows of a sweep by shard or cell."""
        return self.grid.by_part(df, SWEEP_TASK_SHARE)

    def _dish_step(self, sweep: int, total_weight: float):
        def resample_dishes(dishes: pa.Table, weights: pa.Table) -> pa.Table:
            cell = dishes["part"][0].as_py()
            customers = unpack_numbers(dishes["counts"])
            factorised_ids = [
                factorise(ids)
                for ids in self.grid.ids_in_cell(cell, unpack_bigrams(dishes)[0])
            ]
            if sweep == 0:
                tables = np.rint(customers**self.prior.discount).astype(np.int64)
            else:
                gammas, parent_weights = (
                    self._received(weights, topic, *pair)
                    for topic, pair in enumerate(factorised_ids)
                )
                new_table_weight = (
                    self.prior.discount * gammas * parent_weights / total_weight
                )
                tables = sample_table_counts(
                    customers,
                    new_table_weight,
                    self.prior.discount,
                    self._chance(sweep, _SEATING, cell),
                )
            seating = _rows(
                cell, [cell], _SEATING, pack_varints(tables[:0]), pack_varints(tables)
            )
            return pa.Table.from_batches(
                [self._report(cell, factorised_ids, tables), seating]
            )

        return resample_dishes

    def _parent_step(self, sweep: int, parent_tables: int):
        prior = self.prior
        driver_rng = self._chance(sweep, _WORD, 0)
        base_mass = prior.parent_strength + prior.parent_discount * parent_tables
        new_table_weight = (
            prior.parent_discount
            * driver_rng.gamma(base_mass / prior.parent_discount)
            / (self.n_words + 1)
        )
        # Spread the parent's mass not assigned to existing tables uniformly, which matches its expectation.
        base_weight = driver_rng.gamma(base_mass) / (self.n_words + 1)

        def resample_parent(reports: pa.Table) -> pa.Table:
            shard = reports["part"][0].as_py()
            rng = self._chance(sweep, _STATE, shard)
            context_tables, customers = _sum_table_counts(reports)
            tables = sample_table_counts(
                customers,
                np.full(len(customers), new_table_weight),
                prior.parent_discount,
                rng,
            )
            gammas = rng.gamma(prior.strength / prior.discount + context_tables)
            parent_weights = (
                rng.gamma(customers - prior.parent_discount * tables) + base_weight
            )

            requests = reports.filter(reports["sender"].to_numpy() != _NO_SENDER)
            (ranks, offsets), topics = (
                unpack_varints(requests["ranks"]),
                requests["topic"].to_numpy(),
            )
            values = np.array([gammas, parent_weights], np.float32)[
                np.repeat(topics, np.diff(offsets)), ranks
            ]
            replies = _rows(
                shard,
                requests["sender"],
                topics,
                pack(ranks, 0 * offsets),
                pack(values, offsets),
            )
            state = pack_varints(
                np.column_stack([context_tables, customers, tables]).ravel()
            )
            result = pa.Table.from_batches(
                [replies, _rows(shard, [shard], _STATE, pack_varints(ranks[:0]), state)]
            )
            shard_weight = (
                math.fsum(parent_weights)
                + base_weight * len(parent_weights) / self.n_words
            )
            for name, total in zip(
                _TOTALS_FIELDS,
                (customers.sum(), tables.sum(), shard_weight),
                strict=True,
            ):
                result = result.append_column(
                    name, pa.array([None] * len(replies) + [total])
                )
            return result

        return resample_parent

    def _report_singles(self, dishes: pa.RecordBatch) -> pa.RecordBatch:
        cell = dishes["part"][0].as_py()
        keys = unpack_bigrams(dishes)[0][unpack_numbers(dishes["counts"]) == 1]
        return self._report(
            cell,
            [factorise(ids) for ids in self.grid.ids_in_cell(cell, keys)],
            np.ones(len(keys)),
        )

    def _report(
        self,
        cell: int,
        factorised_ids: list[tuple[np.ndarray, np.ndarray]],
        tables: np.ndarray,
    ) -> pa.RecordBatch:
        """Build messages for the shards with the cell's table counts, summed by context and by word."""
        messages = []
        for topic, (ids, indices) in enumerate(factorised_ids):
            order, shards = self.grid.route_words(ids)
            runs = run_offsets(shards)
            sums = np.bincount(indices, tables).astype(np.int64)
            ranks = pack_varints(ids[order] // self.grid.parts, runs)
            messages.append(
                _rows(
                    cell,
                    shards[runs[:-1]],
                    topic,
                    ranks,
                    pack_varints(sums[order], runs),
                )
            )
        return pa.concat_batches(messages)

    def _received(
        self, weights: pa.Table, topic: int, ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up each dish's weight for ``topic`` in the shards' replies to the cell's report."""
        replies = weights.filter(weights["topic"].to_numpy() == topic).sort_by("sender")
        values = np.empty(len(ids))
        values[self.grid.route_words(ids)[0]] = unpack(replies["values"], np.float32)[0]
        return values[indices]

    def _chance(self, sweep: int, topic: int, part: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, topic, part])


def _rows(
    sender: int, parts, topics, ranks: pa.Array, values: pa.Array
) -> pa.RecordBatch:
    headers = {"sender": sender, "part": np.asarray(parts), "topic": topics}
    columns = {
        name: np.full(len(values), value, np.int32) for name, value in headers.items()
    }
    return pa.record_batch(columns | {"ranks": ranks, "values": values})


def _sum_table_counts(reports: pa.Table) -> np.ndarray:
    """Sum the table counts reported to a shard into two rows: totals by context and totals by word."""
    ranks, offsets = unpack_varints(reports["ranks"])
    size = ranks.max() + 1
    flat_indices = (
        np.repeat(reports["topic"].to_numpy(), np.diff(offsets)) * size + ranks
    )
    return (
        np.bincount(flat_indices, unpack_numbers(reports["values"]), 2 * size)
        .astype(np.int64)
        .reshape(2, size)
    )


def _merge_reports(reports: pa.Table) -> pa.Table:
    sums = _sum_table_counts(reports)
    offsets = np.arange(3) * sums.shape[1]
    ranks = pack_varints(np.tile(np.arange(sums.shape[1]), 2), offsets)
    batch = _rows(
        _NO_SENDER,
        reports["part"][0].as_py(),
        [_CONTEXT, _WORD],
        ranks,
        pack_varints(sums.ravel(), offsets),
    )
    return pa.Table.from_batches([batch])


def _filter_multi_customer_dishes(dishes: pa.RecordBatch) -> pa.RecordBatch:
    counts = unpack_numbers(dishes["counts"])
    keys = unpack_bigrams(dishes)[0][counts > 1]
    packed = pack_bigrams(keys >> 32, keys & 0xFFFFFFFF, np.array([0, len(keys)]))
    return pa.record_batch(
        {"part": dishes["part"], **packed, "counts": pack_varints(counts[counts > 1])}
    )
