"""Count product co-occurrences without exploding each basket into one row per pair.

With baskets as the rows of a sparse binary matrix ``X``, the counts are ``X.T @ X``. Each task
computes partial counts over its own baskets in fixed-size chunks, and Spark sums the results.
Neither worker memory nor per-task shuffle size therefore grows with the number of baskets.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counting a chunk uses about ten times its size in memory, and a step uses about fifty bytes per pair.
CHUNK_BYTES = 2 * 2**20
PAIRS_PER_STEP = 2**17


def count_cooccurrences(
    baskets: DataFrame, slack: float = 0.0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute the ``basket_count`` of each co-occurring pair with ``item_a <= item_b``, including self-pairs.

    ``items`` must hold each basket's distinct items in ascending order. If a string column
    ``group`` is present, each group is counted separately.

    With a non-zero ``slack``, tasks prune partial counts of at most that fraction of a chunk's baskets.
    This greatly reduces the shuffle, and undercounts by at most that fraction of all baskets.
    """
    group_cols = [name for name in baskets.columns if name == "group"]
    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    partial_counts = baskets.select(
        col("group") if group_cols else lit("").alias("group"), "items"
    ).mapInArrow(
        partial(_count_partition, slack=slack, chunk_bytes=chunk_bytes),
        f"group string, item_a {item_type}, item_b {item_type}, basket_count bigint",
    )
    return partial_counts.groupBy(*group_cols, "item_a", "item_b").agg(
        F.sum("basket_count").alias("basket_count")
    )


def _count_partition(
    batches: Iterable[pa.RecordBatch], slack: float, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in _split_batches(batches, chunk_bytes):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield from _count_chunk(pa.Table.from_batches(buffer), slack)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _count_chunk(pa.Table.from_batches(buffer), slack)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes``. Spark sizes batches by row count, so large baskets can exceed it."""
    for batch in batches:
        weights = batch["items"].value_lengths().to_numpy() + 1
        for start, end in _split_by_weight(
            weights, max(1, int(weights.sum()) * max_bytes // max(1, batch.nbytes))
        ):
            yield batch.slice(start, end - start)


def _count_chunk(chunk: pa.Table, slack: float) -> Iterator[pa.RecordBatch]:
    baskets = chunk["items"].combine_chunks()
    groups = chunk["group"].combine_chunks().dictionary_encode()
    items = baskets.flatten().dictionary_encode()
    if len(items) == 0:
        return

    # An entry is one item in one basket; item_ids, group_ids and basket_ends have one element per entry.
    sizes = baskets.value_lengths().to_numpy()
    item_ids = items.indices.to_numpy()
    group_ids = np.repeat(groups.indices.to_numpy(), sizes)
    basket_ends = np.repeat(np.cumsum(sizes), sizes)

    # A key identifies an item within a group. Keys are never split across steps, and a key's pair count is
    # bounded by the number of entries in the chunk.
    n_items = len(items.dictionary)
    keys = group_ids.astype(np.int64) * n_items + item_ids
    sort_indices = np.argsort(keys)
    key_bounds = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1, append=-1))
    pair_counts = np.add.reduceat(
        basket_ends[sort_indices] - sort_indices, key_bounds[:-1]
    )
    for start, end in _split_by_weight(pair_counts, PAIRS_PER_STEP):
        entries = sort_indices[key_bounds[start] : key_bounds[end]]
        key_indices = np.repeat(np.arange(start, end), pair_counts[start:end])
        pairs = (
            key_indices * n_items
            + item_ids[_concat_ranges(entries, basket_ends[entries])]
        )
        unique_pairs, counts = np.unique(pairs, return_counts=True)
        above_threshold = counts > slack * chunk.num_rows
        key_indices, item_b_ids = np.divmod(unique_pairs[above_threshold], n_items)
        item_a_entries = sort_indices[key_bounds[key_indices]]
        yield pa.record_batch(
            {
                "group": groups.dictionary.take(group_ids[item_a_entries]),
                "item_a": items.dictionary.take(item_ids[item_a_entries]),
                "item_b": items.dictionary.take(item_b_ids),
                "basket_count": counts[above_threshold],
            }
        )


def _split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split indices into half-open ranges whose total weight, excluding the last element, is below ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    return pairwise(
        np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1, append=-1)).tolist()
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges from ``starts`` to ``ends``."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
