"""Detect benchmark passages in documents with a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A matching document must contain all of them, so the prefix only needs the rarest one. Occurrences
of these prefix tokens are joined to their windows, pruned by length and position, and verified
word by word. Both inputs can be arbitrarily large, and only a bounded-size bitmap is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    collect_set,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    split,
    struct,
)

from tillroll.llm.arrays import count_values, lengths_to_offsets, concat_ranges
from tillroll.llm.tasks import map_slices, get_column_type
from tillroll.llm.words import ALPHANUMERIC_RUN, TokenizedBatch, split_words
from tillroll.operators.lookups import find_hot_keys, salted_join
from tillroll.sources.scratch import materialise

SHINGLE_WORDS = 5
SCREEN_BITS_PER_TOKEN = 1024
MAX_SCREEN_BITS = 2**28
ROWS_PER_BATCH = 20_000


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has the columns ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each item is
    split into sliding windows of ``window`` words; a shorter item forms a single window. The result has
    one row per row of ``docs``, with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching
    window), the matched ``spans`` as word positions, the sorted ids of the matching ``items``, and
    ``contaminated``, which is true if ``n_hit`` is non-zero and at least ``min_percent`` percent of ``n_words``.

    Null and empty texts have no words in either input. Each document row is evaluated independently,
    even if its id is null or duplicated. Duplicate items count once. Items with a null id contribute
    matches but are omitted from ``items``. Other columns are ignored. An empty benchmark yields no matches.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select("doc_id", "text")
    windows = materialise(
        _build_benchmark_windows(benchmark.select("item_id", "text"), window).distinct()
    )
    tokens = windows.select(
        "item_id", "words", "length", posexplode("tokens").alias("offset", "token")
    )
    frequencies = materialise(_count_token_frequencies(docs, _BitmapFilter(tokens)))

    joined = salted_join(
        tokens,
        frequencies,
        "token",
        find_hot_keys(tokens.groupBy("token").count()),
        "left",
    )
    rarest = F.min(struct("frequency", "token", "offset")).alias("rarest")
    prefixes = (
        joined.groupBy("item_id", "words", "length")
        .agg(rarest)
        .select("item_id", "words", "length", "rarest.*")
    )
    # Nulls sort first, so this drops any window containing a shingle that is absent from the corpus.
    prefixes = materialise(prefixes.filter(isnotnull("frequency")))

    docs_and_probes = materialise(_build_probes(docs, _BitmapFilter(prefixes), window))
    probes = docs_and_probes.filter(isnotnull("token")).drop("doc_id")
    candidates = salted_join(
        probes,
        prefixes,
        "token",
        find_hot_keys(prefixes.select("token", "frequency").distinct()),
    )
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    context_offset = greatest(F.col("lead") - F.col("offset"), lit(0))
    candidate_text = array_join(
        F.slice(split("context", " "), context_offset + 1, "length"), " "
    )
    verified = candidates.filter(
        (start >= 0) & (end <= F.col("n_words")) & (candidate_text == F.col("words"))
    )

    spans = sort_array(collect_set(struct(start.alias("start"), end.alias("end"))))
    hits = verified.groupBy("row").agg(
        spans.alias("spans"), sort_array(collect_set("item_id")).alias("items")
    )
    doc_hits = docs_and_probes.filter(isnull("token")).join(hits, "row", "left")
    doc_hits = doc_hits.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "items")}
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    overlap = doc_hits.select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        "items",
    )
    return overlap.withColumn("contaminated", is_contaminated)


class _BitmapFilter:
    """A broadcast bitmap of the ``token`` column, used to drop most non-matching shingles before the join."""

    def __init__(self, tokens: DataFrame):
        widths = collect_set(least("length", lit(SHINGLE_WORDS)))
        n_tokens, self.widths = tokens.agg(count("*"), widths).first()
        self.size = min(MAX_SCREEN_BITS, SCREEN_BITS_PER_TOKEN << n_tokens.bit_length())
        bit = pmod("token", lit(self.size))
        mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
        set_bits = (
            tokens.groupBy(shiftright(bit, 6).alias("at"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self.size // 64, "<i8")
        bitmap[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
        self.bitmap = tokens.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def passing(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shingle width with the positions and tokens of the shingles that pass the filter."""
        for width in self.widths:
            positions, hashes = words.shingles(width)
            bits = hashes.view(np.int64) & (self.size - 1)
            candidates = np.flatnonzero(
                self.bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            )
            yield width, positions[candidates], hashes.view(np.int64)[candidates]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def generate_windows(items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(items["text"], ALPHANUMERIC_RUN)
        lengths = np.minimum(words.counts, window)
        for length in set(lengths.tolist()) - {0}:
            width = min(length, SHINGLE_WORDS)
            all_starts = concat_ranges(
                words.offsets[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            for starts in _batched(all_starts):
                n_tokens = np.full(len(starts), length - width + 1)
                tokens = words.shingles_at(concat_ranges(starts, n_tokens), width).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(words.text_of(starts)),
                        "words": _build_phrases(words, starts, starts + length),
                        "length": np.full(len(starts), length, np.int32),
                        "tokens": pa.ListArray.from_arrays(
                            lengths_to_offsets(n_tokens), tokens
                        ),
                    }
                )

    schema = f"item_id {get_column_type(benchmark, 'item_id')}, words string, length int, tokens array<long>"
    return map_slices(benchmark, generate_windows, schema)


def _count_token_frequencies(docs: DataFrame, screen: _BitmapFilter) -> DataFrame:
    def count_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in screen.passing(
            split_words(batch["text"], ALPHANUMERIC_RUN)
        ):
            yield pa.record_batch(list(count_values(tokens)), ["token", "frequency"])

    partial_counts = map_slices(
        docs.select("text"), count_tokens, "token long, frequency long"
    )
    return partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _build_probes(docs: DataFrame, screen: _BitmapFilter, window: int) -> DataFrame:
    """Return one row per document with a null ``token``, plus one per candidate occurrence of a prefix token.

    ``context`` holds all words that a window containing the occurrence could cover, and ``lead`` is
    the number of those words that precede the occurrence.
    """

    def generate_probes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"], ALPHANUMERIC_RUN)
        doc_cols = {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "n_words": pa.array(words.counts),
        }
        probe_types = {
            "token": pa.int64(),
            "position": pa.int64(),
            "lead": pa.int32(),
            "context": pa.string(),
        }
        yield pa.record_batch(
            doc_cols
            | {name: pa.nulls(len(batch), dtype) for name, dtype in probe_types.items()}
        )

        for width, all_positions, all_tokens in screen.passing(words):
            margin = window - width if width == SHINGLE_WORDS else 0
            for positions, tokens in zip(
                _batched(all_positions), _batched(all_tokens), strict=True
            ):
                doc_indices = words.text_of(positions)
                starts = np.maximum(positions - margin, words.offsets[doc_indices])
                ends = np.minimum(
                    positions + width + margin, words.offsets[doc_indices + 1]
                )
                probe_cols = {
                    "token": tokens,
                    "position": positions - words.offsets[doc_indices],
                    "lead": (positions - starts).astype(np.int32),
                    "context": _build_phrases(words, starts, ends),
                }
                yield pa.record_batch(
                    {name: col.take(doc_indices) for name, col in doc_cols.items()}
                    | probe_cols
                )

    schema = f"row long, doc_id {get_column_type(docs, 'doc_id')}, n_words long, "
    indexed_docs = docs.withColumn("row", monotonically_increasing_id())
    return map_slices(
        indexed_docs,
        generate_probes,
        schema + "token long, position long, lead int, context string",
    )


def _batched(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + ROWS_PER_BATCH]
        for start in range(0, len(values), ROWS_PER_BATCH)
    )


def _build_phrases(
    words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    word_strings = words.spelled(concat_ranges(starts, ends - starts))
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), word_strings), " "
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_state(words: Column, max_end: Column) -> Column:
        return struct(
            words.cast("long").alias("words"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reached"], span["start"]), max_end
        )

    return aggregate(sorted_spans, make_state(lit(0), lit(0)), merge_span)["words"]
