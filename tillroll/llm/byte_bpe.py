"""Byte-level BPE encoding and decoding with a given rank table.

A regex splits each text into pre-tokens, which are looked up in the vocabulary with a minimal perfect
hash. On a miss, the pre-token becomes a linked list of bytes, and a heap is used to merge the
lowest-ranked adjacent pair until no merges remain. Neither encoding nor decoding needs a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.tasks import add_computed_columns

# Pre-tokenisation pattern used by the common byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK = 2**21
MAX_VOCABULARY_BYTES = 32 * 2**20

# Limits for each Python worker's LRU cache of merge results. Only short pre-tokens are cached.
MERGE_CACHE_SIZE = 2**18
MAX_CACHE_KEY_BYTES = 64


class Vocabulary:
    """A BPE vocabulary whose ranks are also the token ids. Its size is capped because it is broadcast."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_RANK
        ):
            raise ValueError(f"ranks must be distinct, and from 0 to below {MAX_RANK}")
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"the tokens take more than {MAX_VOCABULARY_BYTES} bytes")
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array(list(ranks.values()), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._token_of_id = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with one Base64-encoded token and its rank per line."""
        pairs = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, treating null as empty. Each distinct pre-token is encoded once."""
        pieces, piece_offsets = [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            pieces += self.pattern.findall(
                (text or b"").decode(errors="replace"), concurrent=False
            )
            piece_offsets.append(len(pieces))
        dict_encoded = (
            pa.array(pieces, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        ids, starts, lengths = self._resolved(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[indices])[piece_offsets]
        return pa.ListArray.from_arrays(
            offsets, ids[concat_ranges(starts[indices], lengths[indices])]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        unknown_id = len(self._token_of_id) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._token_of_id.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_invalid[
                np.searchsorted(offsets, np.flatnonzero(tokens.is_null()), side="right")
                - 1
            ] = True
        data, token_offsets = unpack(tokens.fill_null(b""), np.uint8)
        return pack(data, token_offsets[offsets]).take(
            pa.array(np.arange(len(is_invalid)), mask=is_invalid)
        )

    def _resolved(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus the start and length of each pre-token's slice of it."""
        starts = self._whole_tokens.find(pieces)
        misses = np.flatnonzero(starts < 0)
        cached_merge = self._remembered_merge
        rank_of = self.ranks.get
        merged = [
            (
                cached_merge(piece)
                if len(piece) <= MAX_CACHE_KEY_BYTES
                else merge_bytes(rank_of, piece)
            )
            for piece in pieces.take(misses).to_numpy(zero_copy_only=False).tolist()
        ]
        merged_ids, offsets = unpack(pa.array(merged, pa.binary()), np.int32)
        lengths = np.ones(len(pieces), np.int64)
        starts[misses], lengths[misses] = len(self._ids) + offsets[:-1], np.diff(
            offsets
        )
        return np.concatenate([self._ids, merged_ids]), starts, lengths

    @cached_property
    def _remembered_merge(self) -> Callable[[bytes], bytes]:
        return lru_cache(MERGE_CACHE_SIZE)(partial(merge_bytes, self.ranks.get))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_remembered_merge"
        }


def merge_bytes(rank_of: Callable[[bytes], int | None], piece: bytes) -> bytes:
    """Apply BPE merges to ``piece`` and return its token ids as packed 32-bit integers.

    The lowest-ranked pair is merged first, taking the leftmost on ties. Segments are identified by
    their start offset. Each heap entry holds a candidate merge's rank and resulting span, and is
    stale once that span no longer consists of exactly two current segments.
    """
    size = len(piece)
    next_start = [*range(1, size + 1), 0]
    prev_start = [*range(-1, size)]
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := rank_of(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if start and (rank := rank_of(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := rank_of(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(rank_of(piece[start : (start := next_start[start])]))
    return pack_numbers(f"{len(ids)}i", *ids)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each ``text`` in full and add the token ``ids``, without special tokens.

    Null or empty text yields an empty list. Rows are encoded independently. An existing ``ids``
    column is replaced, and all other columns are preserved.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [broadcast_vocab.value.encode(texts)], ["ids"]
        )

    return add_computed_columns(docs, encode_batch, "ids array<int>", "text")


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if the list is null or contains a null or unknown id.

    The result is binary because a slice of a text's ids can end in the middle of a character. An
    existing ``decoded`` column is replaced, and all other columns are preserved.
    """
    broadcast_vocab = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [broadcast_vocab.value.decode(id_lists)], ["decoded"]
        )

    return add_computed_columns(encoded_docs, decode_batch, "decoded binary", "ids")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single step, so each task needs one Python worker instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
        )

    return add_computed_columns(
        docs, round_trip_batch, "ids array<int>, decoded binary", "text"
    )
