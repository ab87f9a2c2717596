"""Tokenize a batch of texts into 64-bit word and shingle hashes, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    ArrowColumn,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

# Word patterns. Both treat every non-ASCII character as part of a word, so they also work on UTF-8 bytes.
NON_SPACE_RUN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_RUN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts. Text ``i`` starts at word ``offsets[i]`` and at byte ``text_starts[i]``."""

    data: bytes
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as lower-cased strings."""
        lengths = self.ends[positions] - self.starts[positions]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[positions], lengths)
        ]
        return pack(word_bytes, lengths_to_offsets(lengths)).cast(pa.string())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every ``width``-word shingle that lies within a single text."""
        positions = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        num_windows = max(len(self.hashes) - width + 1, 0)
        return (
            positions,
            _combine_hashes([self.hashes[i : i + num_windows] for i in range(width)])[
                positions
            ],
        )

    def shingles_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the hashes of the ``width``-word shingles that start at ``positions``."""
        return _combine_hashes([self.hashes[positions + i] for i in range(width)])


def split_words(texts: ArrowColumn, pattern: str) -> TokenizedBatch:
    """Lower-case A-Z and tokenize each text with one of this module's patterns. Null texts produce no words."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    space_prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    raw, text_offsets = unpack(space_prefixed, np.uint8)
    data = (raw.tobytes() + b" " * 8).lower()

    is_word_byte = bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedBatch(
        data,
        text_offsets[:-1] + 1,
        offsets,
        starts,
        ends,
        _hash_spans(data, starts, ends),
    )


def hash_strings(strings: ArrowColumn) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column, which must not contain nulls."""
    data, offsets = unpack(strings, np.uint8)
    return _hash_spans(data.tobytes() + bytes(8), offsets[:-1], offsets[1:])


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in eight-byte chunks. The data must have eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_sizes = np.minimum(
            np.repeat(lengths[long_spans], extra_chunks) - chunk_offsets, 8
        )
        chunks = (
            uint64_view[np.repeat(starts[long_spans], extra_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(extra_chunks)[:-1],
        )
    return mix64(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return mix64(hashes)
