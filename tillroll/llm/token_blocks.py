"""Encode a corpus as blocks of token ids, and shuffle them to the count tables as packed messages.

Words are hash-partitioned into ``side ** 2`` shards and ranked by descending frequency, so most ids
are small. Bigrams are partitioned over a ``side`` by ``side`` grid of cells, which limits skew from
frequent words. Blocks are pre-aggregated, so each one shuffles a distinct word or bigram only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import monotonically_increasing_id

from tillroll.llm.arrays import (
    ArrowColumn,
    factorise,
    lengths_to_offsets,
    pack,
    pack_varints,
    run_offsets,
    unpack,
    unpack_varints,
)
from tillroll.llm.tasks import map_slices, get_shuffle_partitions, get_column_type
from tillroll.llm.words import NON_SPACE_RUN, split_words

BLOCK_BYTES = 6 * 2**20

# End-of-text token. It also serves as the context of the next text's first word.
_END_TOKEN = np.uint64(0)


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into one row per slice.

    Materialise the result before use, as ``block`` ids are non-deterministic.

    ``hashes`` and ``counts`` list the block's distinct tokens in hash order. ``tokens`` encodes the
    texts as indices into the block vocabulary, which is that list sorted by descending count.
    ``lengths`` holds the token count for each of the ``doc_ids``.
    """

    def build_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"], NON_SPACE_RUN)
        hashes, tokens = factorise(
            np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
        )
        counts = np.bincount(tokens)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": pack_varints(words.counts + 1),
                "tokens": pack_varints(
                    np.argsort(_argsort_descending(counts)).astype(np.int32)[tokens]
                ),
                "hashes": pack(hashes, [0, len(hashes)]),
                "counts": pack_varints(counts),
                "n_tokens": [len(tokens)],
            }
        )

    schema = f"doc_ids array<{get_column_type(docs, 'doc_id')}>, "
    schema += (
        "lengths binary, tokens binary, hashes binary, counts binary, n_tokens long"
    )
    blocks = map_slices(docs.select("doc_id", "text"), build_block, schema, BLOCK_BYTES)
    return blocks.withColumn("block", monotonically_increasing_id())


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each row as a single-row batch. Intended for large, packed rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    return df.mapInArrow(map_partition, schema)


def unpack_numbers(column: ArrowColumn) -> np.ndarray:
    """Decode a varint-packed column into one flat array, in row order."""
    return unpack_varints(column)[0]


@dataclass(frozen=True)
class Bigrams:
    """A block's distinct bigrams, as indices into its vocabulary, and the bigram index of each token."""

    contexts: np.ndarray
    words: np.ndarray
    at_token: np.ndarray


@dataclass(frozen=True)
class PartitionGrid:
    """Partitions words into shards and bigrams into cells. A word's id is ``rank_in_shard * parts + shard``."""

    side: int

    @property
    def parts(self) -> int:
        """The number of shards, which is also the number of cells."""
        return self.side**2

    def by_part(self, df: DataFrame, partition_fraction: float = 1) -> GroupedData:
        """Group by shard or cell, spreading the groups evenly across tasks.

        Cheap stages can set ``partition_fraction`` to use only a fraction of the shuffle partitions.
        """
        num_partitions = min(
            self.parts,
            math.ceil(partition_fraction * get_shuffle_partitions(df.sparkSession)),
        )
        return df.repartitionById(num_partitions, "part").groupBy("part")

    def count_words(self, blocks: DataFrame) -> DataFrame:
        """Build the vocabulary: one row per shard with ``hashes`` and ``counts`` in rank order, and ``n_words``."""

        def merge_counts(messages: pa.Table) -> pa.Table:
            hashes, inverse = factorise(unpack(messages["hashes"], np.uint64)[0])
            counts = np.bincount(inverse, unpack_numbers(messages["counts"])).astype(
                np.int64
            )
            order = _argsort_descending(counts)
            ranked = {
                "hashes": pack(hashes[order], [0, len(order)]),
                "counts": pack_varints(counts[order]),
            }
            return pa.table(
                {"part": messages["part"][:1], **ranked, "n_words": [len(order)]}
            )

        schema = "part int, hashes binary, counts binary, n_words long"
        return self.by_part(self._sent_hashes(blocks)).applyInArrow(
            merge_counts, schema
        )

    def with_ids(self, blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Replace each block's hashes with ``ids``: the id plus 1 of each block vocabulary entry, or 0 if unknown."""
        parts = self.parts

        def lookup_ids(requests: pa.Table, shard: pa.Table) -> pa.Table:
            hashes, offsets = unpack(requests["hashes"], np.uint64)
            vocab_hashes, _ = unpack(shard["hashes"], np.uint64)
            order = np.argsort(vocab_hashes)
            ids = np.append(order * parts + shard["part"].to_numpy() + 1, 0)
            packed_ids = pack_varints(ids[find(vocab_hashes[order], hashes)], offsets)
            return requests.select(["block", "part"]).append_column("ids", packed_ids)

        def attach_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
            ids = unpack_numbers(responses.sort_by("part")["ids"])[
                _argsort_descending(unpack_numbers(block["counts"]))
            ]
            return block.drop_columns("counts").append_column("ids", pack_varints(ids))

        requests = self.by_part(self._sent_hashes(blocks).drop("counts"))
        responses = requests.cogroup(self.by_part(vocabulary.select("part", "hashes")))
        responses = responses.applyInArrow(
            lookup_ids, "block long, part int, ids binary"
        )
        texts = blocks.select("block", "doc_ids", "lengths", "tokens", "counts")
        schema = texts.drop("counts").schema.add("ids", "binary")
        return (
            texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(attach_ids, schema)
        )

    def count_pairs(self, blocks: DataFrame) -> DataFrame:
        """Count distinct bigrams per cell, packed in ascending order as ``contexts``, ``words`` and ``counts``."""

        def merge_counts(messages: pa.Table) -> pa.Table:
            keys, inverse = factorise(unpack_bigrams(messages)[0])
            counts = np.bincount(inverse, unpack_numbers(messages["counts"])).astype(
                np.int64
            )
            packed = pack_bigrams(
                keys >> 32, keys & 0xFFFFFFFF, np.array([0, len(keys)])
            )
            return pa.table(
                {"part": messages["part"][:1], **packed, "counts": pack_varints(counts)}
            )

        schema = "part int, contexts binary, words binary, counts binary"
        return self.by_part(self.sent_pairs(blocks)).applyInArrow(merge_counts, schema)

    def sent_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return the distinct bigrams of in-vocabulary words and their counts, one row per block and cell."""

        def split_by_cell(block: pa.RecordBatch) -> pa.RecordBatch:
            ids = unpack_numbers(block["ids"]) - 1
            bigrams = build_bigrams(block)
            indices, cells = self.route_pairs(ids, bigrams)
            offsets = run_offsets(cells)
            local_ids = ids // self.side
            packed = pack_bigrams(
                local_ids[bigrams.contexts[indices]],
                local_ids[bigrams.words[indices]],
                offsets,
            )
            return _build_message(
                block,
                cells,
                offsets,
                **packed,
                counts=pack_varints(np.bincount(bigrams.at_token)[indices], offsets),
            )

        schema = "block long, part int, contexts binary, words binary, counts binary"
        return map_rows(blocks.select("block", "ids", "tokens"), split_by_cell, schema)

    def sent_words(self, blocks: DataFrame) -> DataFrame:
        """Return the ``ranks`` of in-vocabulary words, one row per block and shard."""

        def split_by_shard(block: pa.RecordBatch) -> pa.RecordBatch:
            ids = unpack_numbers(block["ids"]) - 1
            indices, shards = self.route_words(ids)
            offsets = run_offsets(shards)
            return _build_message(
                block,
                shards,
                offsets,
                ranks=pack_varints(ids[indices] // self.parts, offsets),
            )

        return map_rows(
            blocks.select("block", "ids"),
            split_by_shard,
            "block long, part int, ranks binary",
        )

    def route_words(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shards of in-vocabulary words, in request and response order."""
        in_vocab = np.flatnonzero(ids >= 0)
        return self._routed(in_vocab, ids[in_vocab] % self.parts)

    def route_pairs(
        self, ids: np.ndarray, bigrams: Bigrams
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cells of bigrams of in-vocabulary words, in request and response order."""
        coords = np.where(ids >= 0, ids % self.side, -self.parts)
        cells = coords[bigrams.contexts] * self.side + coords[bigrams.words]
        in_vocab = np.flatnonzero(cells >= 0)
        return self._routed(in_vocab, cells[in_vocab])

    def ids_in_cell(self, cell: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode a cell's bigram keys into global context ids and word ids."""
        return (keys >> 32) * self.side + cell // self.side, (
            keys & 0xFFFFFFFF
        ) * self.side + cell % self.side

    def _routed(
        self, indices: np.ndarray, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(parts.astype(np.min_scalar_type(self.parts)), kind="stable")
        return indices[order], parts[order].astype(np.int32)

    def _sent_hashes(self, blocks: DataFrame) -> DataFrame:
        def split_by_shard(block: pa.RecordBatch) -> pa.RecordBatch:
            hashes, _ = unpack(block["hashes"], np.uint64)
            shards = (
                ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)
            ).astype(np.int32)
            offsets = run_offsets(shards)
            counts = pack_varints(unpack_numbers(block["counts"]), offsets)
            return _build_message(
                block, shards, offsets, hashes=pack(hashes, offsets), counts=counts
            )

        schema = "block long, part int, hashes binary, counts binary"
        return map_rows(
            blocks.select("block", "hashes", "counts"), split_by_shard, schema
        )


def build_bigrams(block: pa.RecordBatch | pa.Table) -> Bigrams:
    """Build a block's bigrams by pairing each token with the previous one."""
    tokens = unpack_numbers(block["tokens"])
    keys, inverse = factorise(np.roll(tokens, 1) << 32 | tokens)
    return Bigrams(keys >> 32, keys & 0xFFFFFFFF, inverse)


def pack_bigrams(
    contexts: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack rows of bigrams. A context is encoded as its value plus 1, or 0 if it repeats the row's previous one."""
    is_run_start = np.diff(contexts, prepend=-1) != 0
    is_run_start[offsets[:-1][np.diff(offsets) > 0]] = True
    return {
        "contexts": pack_varints((contexts + 1) * is_run_start, offsets),
        "words": pack_varints(words, offsets),
    }


def unpack_bigrams(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams of all rows as keys with the context in the high 32 bits, and the row offsets."""
    encoded, offsets = unpack_varints(batch["contexts"])
    is_run_start = encoded > 0
    return (encoded[is_run_start] - 1)[
        lengths_to_offsets(is_run_start)[1:] - 1
    ] << 32 | unpack_numbers(batch["words"]), offsets


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or ``len(sorted_values)`` if it is missing."""
    distinct, inverse = factorise(queries)
    indices = np.searchsorted(sorted_values, distinct)
    in_bounds = np.flatnonzero(indices < len(sorted_values))
    indices[in_bounds[sorted_values[indices[in_bounds]] != distinct[in_bounds]]] = len(
        sorted_values
    )
    return indices[inverse]


def _argsort_descending(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _build_message(
    block: pa.RecordBatch, parts: np.ndarray, offsets: np.ndarray, **columns: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "part": parts[offsets[:-1]],
            **columns,
        }
    )
