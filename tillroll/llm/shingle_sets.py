"""Per-document shingle sets, annotated with each shingle's corpus-wide rarity.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts, shuffles them
to hash buckets, and gets back a one-byte rarity level per shingle. Even a shingle in a third of all
documents thus adds only one entry per block to its bucket, and no document ids are shuffled with the counts.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tillroll.llm.arrays import (
    ArrowColumn,
    count_values,
    factorise,
    pack,
    row_sums,
    run_offsets,
    unpack,
)
from tillroll.llm.prefix_signatures import max_missing_tokens, rarity_levels
from tillroll.llm.tasks import ROW_BYTES, get_shuffle_partitions, get_column_type
from tillroll.llm.words import NON_SPACE_RUN, split_words

BLOCK_BYTES = 4 * 2**20


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and, if it could match another at ``threshold``, the set.

    ``digest`` identifies the set. ``tokens`` holds the hashes of shingles that may occur in other rows,
    and ``levels`` their rarity. All three are null if too many shingles are unique to the row.
    """
    docs = docs.select("doc_id", "text")
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or 0
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_partitions = min(n_partitions, 1 + 32 * total_bytes // BLOCK_BYTES)
    n_blocks = max(n_partitions, math.ceil(total_bytes / BLOCK_BYTES))

    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = (
        docs.withColumn("block", block_id)
        .repartitionById(n_partitions, "block")
        .groupBy("block")
    )

    def count_block_shingles(rows: pa.Table) -> pa.Table:
        return _count_shingles(rows, shingle_size, n_blocks)

    def build_block_sets(rows: pa.Table, rarity: pa.Table) -> pa.Table:
        return _build_set_records(rows, rarity, shingle_size, threshold)

    shingle_counts = blocks.applyInArrow(
        count_block_shingles, "sender int, bucket int, keys binary, counts binary"
    )
    buckets = shingle_counts.repartitionById(n_partitions, "bucket").groupBy("bucket")
    rarity = buckets.applyInArrow(
        _compute_bucket_rarity, "sender int, bucket int, levels binary"
    )
    schema = f"doc_id {get_column_type(docs, 'doc_id')}, size long, digest binary, tokens binary, levels binary"
    rarity_by_block = rarity.repartitionById(n_partitions, "sender").groupBy("sender")
    return blocks.cogroup(rarity_by_block).applyInArrow(build_block_sets, schema)


def _shingle_texts(
    texts: ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes, each text's sorted indices into them, and the row offsets."""
    words = split_words(texts, NON_SPACE_RUN)
    row_indices = [
        np.repeat(np.arange(len(texts)), np.maximum(words.counts - shingle_size + 1, 0))
    ]
    hashes = [words.shingles(shingle_size)[1]]
    for length in range(1, shingle_size):
        row_indices.append(np.flatnonzero(words.counts == length))
        hashes.append(words.shingles_at(words.offsets[row_indices[-1]], length))
    tokens, token_ids = factorise(np.concatenate(hashes))
    packed_pairs, _ = count_values(np.concatenate(row_indices) << 32 | token_ids)
    return (
        tokens,
        packed_pairs & 0xFFFFFFFF,
        np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32),
    )


def _count_shingles(rows: pa.Table, shingle_size: int, n_buckets: int) -> pa.Table:
    """Count a block's documents per shingle. A hash's high 32 bits select the bucket and its low 32 bits are the key.

    Shingles that collide on bucket and key are counted together. This slightly overestimates their
    frequency, but consistently across all blocks, so it cannot cause a missed match.
    """
    tokens, token_ids, _ = _shingle_texts(rows["text"], shingle_size)
    buckets = (
        ((tokens >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    ).astype(np.int32)
    bucket_offsets = run_offsets(buckets)
    return pa.table(
        {
            "sender": pa.repeat(rows["block"][0], len(bucket_offsets) - 1),
            "bucket": buckets[bucket_offsets[:-1]],
            "keys": pack(tokens.astype(np.uint32), bucket_offsets),
            "counts": pack(
                np.bincount(token_ids, minlength=len(tokens)).astype(np.uint32),
                bucket_offsets,
            ),
        }
    )


def _compute_bucket_rarity(received: pa.Table) -> pa.Table:
    keys, offsets = unpack(received["keys"], np.uint32)
    _, indices = factorise(keys)
    levels = rarity_levels(
        np.bincount(indices, weights=unpack(received["counts"], np.uint32)[0])
    )
    return received.select(["sender", "bucket"]).append_column(
        "levels", pack(levels[indices], offsets)
    )


def _build_set_records(
    rows: pa.Table, rarity: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    tokens, token_ids, offsets = _shingle_texts(rows["text"], shingle_size)
    levels, _ = unpack(rarity.sort_by("bucket")["levels"], np.uint8)
    if len(levels) != len(tokens):
        raise RuntimeError(
            "the documents changed while their shingles were being counted"
        )
    sizes = np.diff(offsets)
    can_match = (sizes > 0) & (
        row_sums(levels[token_ids] == 0, offsets)
        <= max_missing_tokens(sizes, threshold)
    )

    columns = {name: [None] * len(rows) for name in ("digest", "tokens", "levels")}
    for row in np.flatnonzero(can_match):
        row_token_ids = token_ids[offsets[row] : offsets[row + 1]]
        shared_token_ids = row_token_ids[levels[row_token_ids] > 0]
        columns["digest"][row] = hashlib.blake2b(
            tokens[row_token_ids].tobytes(), digest_size=16
        ).digest()
        columns["tokens"][row] = tokens[shared_token_ids].tobytes()
        columns["levels"][row] = levels[shared_token_ids].tobytes()
    arrow_columns = {
        name: pa.array(values, pa.binary()) for name, values in columns.items()
    }
    return pa.table({"doc_id": rows["doc_id"], "size": sizes} | arrow_columns)
