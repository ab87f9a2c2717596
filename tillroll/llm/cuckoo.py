"""Sharded cuckoo filters over 16-byte digests (Fan et al., CoNEXT 2014).

A filter has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom
filter, it supports deletion. The shard, bucket and fingerprint come from separate bytes of the digest.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    isnull,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    substring,
    unhex,
)

from tillroll.llm.arrays import ArrowColumn, run_offsets, unpack
from tillroll.llm.tasks import prepare_workers
from tillroll.sources.scratch import materialise

BatchFilter = Callable[[pa.RecordBatch], pa.RecordBatch]

SLOTS = 4
MAX_EVICTIONS = 500
MIN_SHARDS = 8
KEYS_PER_SHARD = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Number of salts used to spread each shard's probes across tasks when the filters are too large to broadcast.
PROBE_SALTS = 128

_DIGEST = np.dtype(
    [("shard", ">u4"), ("bucket", "<u4"), ("fingerprint", "<u2"), ("unused", "V6")]
)


class CuckooFilter:
    """The filter for one shard: a power-of-two number of buckets of ``SLOTS`` fingerprints. Zero marks a free slot."""

    def __init__(self, slots: bytes):
        self.buckets = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).tolist()
        self._chance = random.Random(0)

    def to_bytes(self) -> bytes:
        """Serialise the filter to the format accepted by the constructor."""
        return np.array(self.buckets, np.uint16).tobytes()

    def insert(self, keys: ArrowColumn) -> bool:
        """Insert keys, which must not already be present. Return False if the filter overflowed and must be rebuilt."""
        return all(self._place(*placement) for placement in self._places(keys))

    def delete(self, keys: ArrowColumn) -> None:
        """Delete keys, which must be present in the filter."""
        for fingerprint, first, second in self._places(keys):
            bucket = self.buckets[
                first if fingerprint in self.buckets[first] else second
            ]
            bucket[bucket.index(fingerprint)] = 0

    def _places(self, keys: ArrowColumn) -> Iterator[tuple[int, int, int]]:
        return zip(
            *[
                array.tolist()
                for array in _places(unpack(keys, _DIGEST)[0], len(self.buckets))
            ],
            strict=True,
        )

    def _place(self, fingerprint: int, first: int, second: int) -> bool:
        bucket_index = first if 0 in self.buckets[first] else second
        for _ in range(MAX_EVICTIONS):
            bucket = self.buckets[bucket_index]
            if 0 in bucket:
                bucket[bucket.index(0)] = fingerprint
                return True
            slot = self._chance.randrange(SLOTS)
            fingerprint, bucket[slot] = bucket[slot], fingerprint
            bucket_index = _alternate_bucket(
                bucket_index, fingerprint, len(self.buckets)
            )
        return False


@dataclass(frozen=True)
class ShardedFilter:
    """Cuckoo filters stored one per row in a DataFrame with the columns ``shard`` and ``slots``."""

    shards: DataFrame
    n_shards: int
    n_buckets: int

    @classmethod
    def build(cls, keys: DataFrame) -> ShardedFilter:
        """Build filters from a ``key`` column of distinct digests, with capacity for about twice as many keys."""
        n_keys = keys.count()
        n_shards = max(MIN_SHARDS, math.ceil(n_keys / KEYS_PER_SHARD))
        n_buckets = 2 ** max(2, (2 * n_keys // (n_shards * SLOTS)).bit_length())
        while True:
            free_slots = unhex(repeat(lit("0000"), n_buckets * SLOTS))
            shards = keys.sparkSession.range(n_shards).select(
                col("id").alias("shard"), free_slots.alias("slots")
            )
            if result := cls(shards, n_shards, n_buckets).changed(
                keys.select("key", lit(True).alias("insert"))
            ):
                return result
            n_buckets *= 2

    def changed(self, changes: DataFrame) -> ShardedFilter | None:
        """Return a copy with each ``key`` inserted, or deleted where ``insert`` is false. Return None on overflow."""
        prepare_workers(changes.sparkSession)
        cogrouped = self.shards.groupBy("shard").cogroup(
            self._with_shard(changes).groupBy("shard")
        )
        shards = materialise(
            cogrouped.applyInArrow(_update_shard, "shard long, slots binary")
        )
        return (
            replace(self, shards=shards)
            if shards.filter(isnull("slots")).isEmpty()
            else None
        )

    def screen(self) -> BatchFilter | None:
        """Broadcast the filters and return a per-batch equivalent of ``passing``, or None if they are too large."""
        if 2 * SLOTS * self.n_buckets * self.n_shards > MAX_BROADCAST_BYTES:
            return None
        slots, _ = unpack(self.shards.toArrow().sort_by("shard")["slots"], np.uint16)
        slots_bc = self.shards.sparkSession.sparkContext.broadcast(
            slots.reshape(self.n_shards, self.n_buckets, SLOTS)
        )
        return lambda batch: batch.filter(might_contain(slots_bc.value, batch["key"]))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose ``key`` may be in the filters. Rows are shuffled by shard, so any filter size works."""
        prepare_workers(rows.sparkSession)
        probes = self._with_shard(rows).withColumn(
            "salt", spark_partition_id() % PROBE_SALTS
        )
        filters = self.shards.withColumn(
            "salt", explode(sequence(lit(0), lit(PROBE_SALTS - 1)))
        )
        combined = probes.unionByName(filters, allowMissingColumns=True).repartition(
            "shard", "salt"
        )
        columns = rows.columns

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                runs = run_offsets(batch["shard"].to_numpy())
                for shard_rows in map(batch.slice, runs[:-1], np.diff(runs)):
                    if shard_rows["slots"][0].is_valid:
                        slots = np.frombuffer(
                            shard_rows["slots"][0].as_py(), np.uint16
                        ).reshape(1, -1, SLOTS)
                    probe_rows = shard_rows.filter(
                        shard_rows["slots"].is_null()
                    ).select(columns)
                    yield probe_rows.filter(might_contain(slots, probe_rows["key"]))

        return combined.sortWithinPartitions("shard", isnull("slots")).mapInArrow(
            probe_partition, rows.schema
        )

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        leading_bytes = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long")
        return rows.withColumn("shard", leading_bytes % self.n_shards)


def might_contain(slots: np.ndarray, keys: ArrowColumn) -> np.ndarray:
    """Return a mask of the keys that may be in the filters. ``slots`` has the shape (shards, buckets, slots)."""
    digests, _ = unpack(keys, _DIGEST)
    shards = digests["shard"] % slots.shape[0]
    fingerprints, first, second = _places(digests, slots.shape[1])
    return (
        np.hstack([slots[shards, first], slots[shards, second]])
        == fingerprints[:, None]
    ).any(axis=1)


def _places(
    digests: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints = np.maximum(digests["fingerprint"], 1).astype(np.int64)
    first = digests["bucket"].astype(np.int64) % n_buckets
    return fingerprints, first, _alternate_bucket(first, fingerprints, n_buckets)


def _alternate_bucket(bucket, fingerprint, n_buckets: int):
    return bucket ^ (fingerprint * 0x9E3779B1 >> 12) % n_buckets


def _update_shard(stored: pa.Table, changes: pa.Table) -> pa.Table:
    if not len(changes):
        return stored
    shard_filter = CuckooFilter(stored["slots"][0].as_py())
    is_insert = changes["insert"].to_numpy()
    shard_filter.delete(changes["key"].filter(~is_insert))
    slots = (
        shard_filter.to_bytes()
        if shard_filter.insert(changes["key"].filter(is_insert))
        else None
    )
    return pa.table({"shard": stored["shard"], "slots": pa.array([slots], pa.binary())})
