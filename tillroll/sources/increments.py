"""Incremental loads into stored tables, writing only the changed rows or partitions.

An upsert either rewrites the affected partitions or appends rows with a higher ``VERSION``.
Totals are stored sorted by key, and each load pushes its key filter down to the scan, so Parquet
statistics can skip unaffected files and pages. A load with many keys spread across the key range
still needs a full scan. Each step is a single commit tagged with the load's label, so a job
interrupted between steps can safely rerun all of them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, row_number, struct

from tillroll.operators.lookups import prefilter_by_key, null_safe_anti_join
from tillroll.sources.tables import Table, filter_by_keys

INITIAL_LOAD = "initial"
VERSION = "row_version"
MAX_LISTED_KEYS = 64


def with_version(rows: DataFrame, version: int) -> DataFrame:
    """Set the ``VERSION`` column. These rows supersede any with the same key and a lower version."""
    return rows.withColumn(VERSION, lit(version).cast("long"))


def get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``VERSION`` per key, dropping that column. Null keys are treated as equal."""
    return _deduplicate_by_version(rows, key).drop(VERSION)


def upsert(
    table: Table, rows: DataFrame, keys: DataFrame, load: str | None = None
) -> None:
    """Delete the rows matching ``keys`` from a partitioned table, and insert ``rows``.

    Only partitions with deletes or inserts are rewritten, and their remaining rows are not shuffled.
    """
    if load in table.loads():
        return
    existing_rows = table.read()
    partition_col = col(table.partition_by[0]).cast("string")
    key = struct(*keys.columns).alias("_key")
    candidate_rows, _ = prefilter_by_key(
        existing_rows.select("*", key), keys.select(key), "_key"
    )
    partitions_with_deletes = filter_by_keys(candidate_rows, keys, keys.columns).select(
        partition_col
    )
    affected_partitions = [
        value
        for (value,) in partitions_with_deletes.union(rows.select(partition_col))
        .distinct()
        .collect()
    ]
    retained_rows = null_safe_anti_join(
        existing_rows.filter(
            partition_col.isin(affected_partitions)
            | (partition_col.isNull() & (None in affected_partitions))
        ),
        keys,
    )
    table.replace_partitions(retained_rows.unionByName(rows), affected_partitions, load)


def prefilter_by_column(
    existing_rows: DataFrame, rows: DataFrame, name: str
) -> DataFrame:
    """Filter a string or numeric column to its values in ``rows``, or to their min/max range if there are too many."""
    column = col(name)
    values = [
        value for (value,) in rows.select(name).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(values) <= MAX_LISTED_KEYS:
        return existing_rows.filter(
            reduce(or_, map(column.eqNullSafe, values), lit(False))
        )
    min_value, max_value, has_null = rows.agg(
        F.min(name), F.max(name), bool_or(column.isNull())
    ).first()
    return existing_rows.filter(
        column.between(min_value, max_value) | (column.isNull() & has_null)
    )


def append_unseen(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    load: str,
    among: Column | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the rows whose ``key`` is not yet in the table, and return them.

    Rows that share a key must be identical, and are deduplicated. ``among`` filters the existing rows
    to those that could match, and ``arrange`` partitions or sorts the new rows before they are written.
    """
    new_rows = rows.distinct()
    if table.exists():
        existing_rows = table.read() if among is None else table.read().filter(among)
        matched_rows = filter_by_keys(existing_rows, rows.select(*key).distinct(), key)
        new_rows = filter_by_keys(new_rows, matched_rows, key, how="left_anti")
    return table.append(arrange(new_rows) if arrange else new_rows, load)


def append_with_new_flag(
    table: Table, parts: DataFrame, key: Sequence[str], load: str
) -> DataFrame:
    """Append and return ``parts`` (one row per ``key``), with ``is_new`` true for keys absent from earlier loads.

    Counting ``is_new`` rows counts each order once, even if its lines span several loads.
    """
    if load in table.loads():
        return table.read_load(load)
    if not table.exists():
        return table.append(parts.withColumn("is_new", lit(True)).orderBy(*key), load)
    matched_rows = filter_by_keys(
        prefilter_by_column(table.read(), parts, key[0]).filter("is_new"), parts, key
    )
    flagged_rows = parts.join(
        matched_rows.select(*key, lit(False).alias("is_new")), list(key), "left"
    ).fillna({"is_new": True})
    return table.append(
        flagged_rows.select(*parts.columns, "is_new").orderBy(*key), load
    )


def accumulate_totals(
    table: Table,
    increments: DataFrame,
    key: Sequence[str],
    load: str,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge one increment per ``key`` into that key's latest totals, then append and return the new totals.

    Columns are summed unless ``combine`` specifies another aggregate function. ``VERSION`` is also
    summed, so it increases by one with every load that contains the key.
    """
    totals = with_version(increments, 1)
    if table.exists() and load not in table.loads():
        agg_exprs = [
            (combine or {})
            .get(field.name, F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in totals.schema
            if field.name not in key
        ]
        previous_totals = _deduplicate_by_version(
            filter_by_keys(
                prefilter_by_column(table.read(), increments, key[0]), increments, key
            ),
            key,
        )
        totals = previous_totals.unionByName(totals).groupBy(*key).agg(*agg_exprs)
    return table.append(totals.orderBy(*key), load).drop(VERSION)


def get_pending_loads(source: Table, target: Table) -> list[str]:
    """Return the loads committed to ``source`` but not yet to ``target``, oldest first."""
    committed_loads = set(target.loads())
    return [load for load in source.loads() if load not in committed_loads]


def _deduplicate_by_version(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    version_rank = row_number().over(Window.partitionBy(*key).orderBy(desc(VERSION)))
    return rows.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
