"""Stream deduplication, and exact distinct counts in a streaming aggregation without a set per group.

Each line is exploded into one row for its line ID and one for each distinct-count column. After deduplication,
a plain count of those rows gives the distinct count. State is keyed by group, column and value, which avoids
skew by spreading the orders of a reseller, or of a busy day, across all partitions.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

_LINE_ID_COLUMN = "line_id"


def deduplicate_stream(df: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how often or how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the single task that owns its key. Each
    Arrow batch is therefore deduplicated map-side first, reducing a hot key to a few rows per input task.
    For IDs that are only duplicated by redelivery, this is not worth the Python round trip.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key).append_column(
                    "_row", pa.array(np.arange(batch.num_rows))
                )
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))


def get_first_occurrences(
    lines: DataFrame, group_cols: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Return one row per new line, plus one per non-null value of ``distinct_cols`` that is new to its group."""
    entries = [
        struct(lit(name), col(name).cast("string"))
        for name in (_LINE_ID_COLUMN, *distinct_cols)
    ]
    exploded = lines.select(
        "*", inline(array(*entries)).alias("sighted", "sighted_value")
    )
    return deduplicate_stream(
        exploded.dropna(subset="sighted_value"), *group_cols, "sighted", "sighted_value"
    )


def get_first_occurrences_with_history(
    lines: DataFrame,
    history: DataFrame,
    group_cols: Sequence[str],
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Like ``get_first_occurrences``, but include a ``history`` stream whose lines have no ID and all count as new."""
    occurrences = get_first_occurrences(
        lines.unionByName(history, allowMissingColumns=True), group_cols, distinct_cols
    )
    return occurrences.unionByName(
        history.withColumn("sighted", lit(_LINE_ID_COLUMN)), allowMissingColumns=True
    )


def is_new(col_name: str) -> Column:
    """Return whether a ``get_first_occurrences`` row represents a new value of ``col_name``."""
    return col("sighted") == col_name


def is_new_line() -> Column:
    """Return whether a ``get_first_occurrences`` row represents the line itself; sums must use only these rows."""
    return is_new(_LINE_ID_COLUMN)
