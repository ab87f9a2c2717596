"""Incremental, reversible removal of lines that many documents share.

Exact tables say which documents hold each line and how many do. Sharded cuckoo filters hold just
the lines that are repeated, so all other lines are passed without a look into those tables. The
index never alters a stored text: once documents are deleted from it, ``apply`` gives lines back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from tillroll.llm.arrays import unpack
from tillroll.llm.cuckoo import BatchFilter, ShardedFilter
from tillroll.llm.tasks import (
    map_slices,
    unnest_passthrough_columns,
    add_computed_columns,
    nest_passthrough_columns,
)
from tillroll.operators.lookups import find_hot_keys, lookup_join, salted_join
from tillroll.sources.files import Location
from tillroll.sources.scratch import materialise

# Broadcast threshold for the keys and keeper IDs of all duplicate lines.
MAX_KEEPER_BYTES = 64 * 2**20

_RESULTS = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. ``insert`` and ``delete`` return a new index and leave this one usable.

    Texts are split on line feeds. A line's key is the 128-bit digest of the line after trimming ASCII whitespace
    and lowercasing A-Z. A trimmed line of at least ``min_length`` code points is a duplicate if it occurs in at
    least ``min_documents`` documents. Only the document with the largest ID (the ``keeper``) retains it.

    Rows with the same ID count as one document. Rows with a null ID are neither indexed nor deduplicated.
    """

    min_length: int
    min_documents: int
    references: DataFrame
    counts: DataFrame
    filters: ShardedFilter

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 20, min_documents: int = 3
    ) -> LineIndex:
        """Build an index from ``docs``, which may be empty."""
        references = materialise(_extract_line_references(docs, min_length).distinct())
        counts = materialise(_aggregate_references(references))
        filters = ShardedFilter.build(counts.filter(col("n_docs") >= min_documents))
        return cls(min_length, min_documents, references, counts, filters)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with ``docs`` upserted by ``doc_id``."""
        return self._updated(
            docs,
            materialise(_extract_line_references(docs, self.min_length).distinct()),
        )

    def delete(self, ids: DataFrame) -> LineIndex:
        """Return a new index without the documents listed in the ``doc_id`` column. Unknown IDs are ignored."""
        return self._updated(ids, self.references.limit(0))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Drop duplicate lines from ``text``, except in their keeper document; add ``n_lines`` and ``n_dropped``.

        A null or empty text counts as one empty line and is returned empty. A row whose lines are all dropped
        is kept with empty text. Existing output columns are replaced, and all others are preserved.

        If the duplicate keys fit the broadcast threshold, they are broadcast, and the texts are read once
        without a shuffle. Otherwise a join is used, with salting to spread skewed IDs over many tasks.
        """
        docs = docs.drop("n_lines", "n_dropped")
        rows = nest_passthrough_columns(docs)
        screen = self.filters.screen()
        deduplicate = (
            self._cleaned_in_place
            if screen and self._can_send_keepers(rows)
            else self._cleaned_by_join
        )
        return deduplicate(rows, screen).select(
            *unnest_passthrough_columns(docs), "n_lines", "n_dropped"
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Reloading it also truncates the lineage built up by updates."""
        self.references.write.parquet(f"{path}/references")
        self.counts.write.parquet(f"{path}/counts")
        self.filters.shards.write.parquet(f"{path}/filters")
        settings = {
            "rule": {
                "min_length": self.min_length,
                "min_documents": self.min_documents,
            },
            "filters": {
                "n_shards": self.filters.n_shards,
                "n_buckets": self.filters.n_buckets,
            },
        }
        Location(self.counts.sparkSession, f"{path}/settings.json").publish_text(
            json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by a completed ``save`` call."""
        settings = json.loads(Location(spark, f"{path}/settings.json").read_text())
        return cls(
            **settings["rule"],
            references=spark.read.parquet(f"{path}/references"),
            counts=spark.read.parquet(f"{path}/counts"),
            filters=ShardedFilter(
                spark.read.parquet(f"{path}/filters"), **settings["filters"]
            ),
        )

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.min_documents)

    def _can_send_keepers(self, rows: DataFrame) -> bool:
        """Check whether the keepers can be broadcast. Mismatched ID types are left to Spark to compare in a join."""
        row_bytes = octet_length("key") + octet_length(col("keeper").cast("string")) + 8
        n_bytes = self._repeated(self.counts).agg(F.sum(row_bytes)).first()[0] or 0
        return (
            n_bytes <= MAX_KEEPER_BYTES
            and dict(rows.dtypes)["doc_id"] == dict(self.counts.dtypes)["keeper"]
        )

    def _cleaned_in_place(self, rows: DataFrame, screen: BatchFilter) -> DataFrame:
        """Deduplicate map-side: prefilter the lines, then verify candidates against the broadcast duplicate keys."""
        duplicates = self._repeated(self.counts).select("key", "keeper").toArrow()
        min_length = self.min_length
        duplicates = duplicates.sort_by("key")
        broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
            (unpack(duplicates["key"], "S16")[0], duplicates["keeper"])
        )

        def deduplicate_batch(texts: pa.Array, ids: pa.Array) -> pa.Array:
            keys, keeper_ids = broadcast_lookup.value
            lines = list(_lines(texts))
            doc_ids = ids.to_pylist()
            candidates = screen(_build_line_keys(lines, min_length))
            candidate_keys, _ = unpack(candidates["key"], "S16")
            key_indices = np.searchsorted(keys, candidate_keys)
            is_duplicate = (
                np.searchsorted(keys, candidate_keys, side="right") > key_indices
            )
            confirmed = (
                candidates.drop_columns("key").filter(is_duplicate).to_pydict().values()
            )
            retained_lines = [dict(enumerate(doc_lines)) for doc_lines in lines]
            for row, line_index, keeper_id in zip(
                *confirmed,
                keeper_ids.take(key_indices[is_duplicate]).to_pylist(),
                strict=True,
            ):
                if doc_ids[row] not in (None, keeper_id):
                    del retained_lines[row][line_index]
            return _build_dedup_results(
                lines, [doc_lines.values() for doc_lines in retained_lines]
            )

        return add_computed_columns(rows, deduplicate_batch, _RESULTS, "text", "doc_id")

    def _cleaned_by_join(
        self, rows: DataFrame, screen: BatchFilter | None
    ) -> DataFrame:
        rows = rows.withColumn("text_hash", xxhash64("text"))
        duplicates = self._repeated(self.counts)
        lines = _extract_line_references(
            rows, self.min_length, "text_hash", screen=screen
        )
        candidates = lines if screen else self.filters.passing(lines)
        confirmed = salted_join(
            candidates,
            duplicates.drop("n_docs"),
            "key",
            find_hot_keys(duplicates.select("key", "n_docs")),
        )
        # Group by text as well as ID, so each collected set is bounded by the line count of one row.
        keys_to_drop = confirmed.filter(col("doc_id") != col("keeper")).groupBy(
            "doc_id", "text_hash"
        )
        keys_to_drop = keys_to_drop.agg(collect_set("key").alias("lost"))
        hot_ids = materialise(find_hot_keys(rows.groupBy("doc_id").count()))
        joined = salted_join(
            rows, keys_to_drop, "doc_id", hot_ids, "left", also_on=["text_hash"]
        )
        return add_computed_columns(joined, _remove_lines, _RESULTS, "text", "lost")

    def _updated(self, changed_docs: DataFrame, added: DataFrame) -> LineIndex:
        """Recount only the old and new keys of the changed documents, and apply the deltas to the filters."""
        ids = materialise(changed_docs.select("doc_id").distinct())
        removed = lookup_join(self.references, ids, "doc_id", "left_semi")
        references = lookup_join(
            self.references, ids, "doc_id", "left_anti"
        ).unionByName(added)
        affected_keys = materialise(removed.unionByName(added).select("key").distinct())
        updated_counts = materialise(
            _aggregate_references(
                lookup_join(references, affected_keys, "key", "left_semi")
            )
        )
        counts = lookup_join(
            self.counts, affected_keys, "key", "left_anti"
        ).unionByName(updated_counts)

        old_duplicates = lookup_join(
            self._repeated(self.counts), affected_keys, "key", "left_semi"
        )
        deltas = old_duplicates.select("key", lit(-1).alias("step")).union(
            self._repeated(updated_counts).select("key", lit(1))
        )
        changes = (
            deltas.groupBy("key")
            .agg(F.sum("step").alias("step"))
            .filter(col("step") != 0)
        )
        filters = self.filters.changed(
            changes.select("key", (col("step") > 0).alias("insert"))
        )
        filters = filters or ShardedFilter.build(self._repeated(counts))
        return replace(self, references=references, counts=counts, filters=filters)


def _aggregate_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _extract_line_references(
    docs: DataFrame,
    min_length: int,
    *passthrough_cols: str,
    screen: BatchFilter | None = None,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``passthrough_cols`` for each row's distinct long lines that pass ``screen``."""

    def extract_keys(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, row_indices = [], []
        for row, lines in enumerate(_lines(rows["text"])):
            row_keys = {
                _key(line) for line in lines if _meets_min_length(line, min_length)
            }
            keys += row_keys
            row_indices += [row] * len(row_keys)
        source_rows = rows.drop_columns("text").take(pa.array(row_indices, pa.int64()))
        references = source_rows.add_column(0, "key", pa.array(keys, pa.binary()))
        yield screen(references) if screen and keys else references

    docs_with_id = docs.select("doc_id", *passthrough_cols, "text").filter(
        isnotnull("doc_id")
    )
    return map_slices(
        docs_with_id,
        extract_keys,
        f"key binary, {docs_with_id.drop('text').schema.toNullable().toDDL()}",
    )


def _build_line_keys(lines: list[list[bytes]], min_length: int) -> pa.RecordBatch:
    """Return the ``key``, ``row`` and line index (``place``) of every line with at least ``min_length`` bytes."""
    positions = [
        (row, i)
        for row, doc_lines in enumerate(lines)
        for i, line in enumerate(doc_lines)
        if len(line) >= min_length
    ]
    keys = pa.array([_key(lines[row][i]) for row, i in positions], pa.binary())
    rows, line_indices = np.array(positions, np.int64).reshape(-1, 2).T
    return pa.record_batch({"key": keys, "row": rows, "place": line_indices})


def _remove_lines(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
    lines, retained_lines = list(_lines(texts)), []
    for doc_lines, keys_to_drop in zip(lines, lost_keys.to_pylist(), strict=True):
        keys_to_drop = set(keys_to_drop or ())
        retained_lines.append(
            [line for line in doc_lines if _key(line) not in keys_to_drop]
            if keys_to_drop
            else doc_lines
        )
    return _build_dedup_results(lines, retained_lines)


def _build_dedup_results(
    lines: list[list[bytes]], retained_lines: list[Collection[bytes]]
) -> pa.Array:
    columns = {
        "text": pa.array(
            [b"\n".join(doc_lines) for doc_lines in retained_lines], pa.binary()
        ).view(pa.string()),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_dropped": [
            len(before) - len(after)
            for before, after in zip(lines, retained_lines, strict=True)
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return ((text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist())


def _meets_min_length(line: bytes, min_length: int) -> bool:
    """Check the trimmed length in code points. Each takes at most four bytes, so only a prefix needs decoding."""
    return len(line.strip()[: 4 * min_length].decode(errors="replace")) >= min_length


def _key(line: bytes) -> bytes:
    """Hash the normalized line. On bytes, ``strip`` and ``lower`` affect only ASCII characters."""
    return hashlib.blake2b(line.strip().lower(), digest_size=16).digest()
