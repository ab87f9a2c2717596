"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A document is compressed with every
dictionary and assigned the language with the smallest output. Prediction needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    create_map,
    desc,
    isnotnull,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillroll.llm.tasks import add_computed_columns

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64 * 2**20

_LETTER = regex.compile(r"\p{L}")
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)

# Allow short matches, and omit frame fields that are identical for all languages.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}

# Compress long texts in chunks, or matches within the text would soon outweigh dictionary matches.
CHUNK_BYTES = 4096

# Without compressible padding, Zstandard stores very short texts uncompressed and all languages tie.
_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one compression dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        docs_per_language: int = 300,
        dictionary_bytes: int = 2**17,
    ) -> LanguageIdentifier:
        """Build dictionaries from a sample of rows with a non-null ``lang`` and at least one letter in ``text``.

        At most ``docs_per_language`` distinct texts are sampled per language. Sampling is by text hash, so
        duplicates neither displace other texts nor leave a language with an empty sample. Texts larger than
        5% of a dictionary rank last. The combined dictionary size is limited to ``MAX_MODEL_BYTES``.
        """
        valid_docs = labelled_docs.select("lang", "text").filter(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        max_languages = MAX_MODEL_BYTES // dictionary_bytes
        counts = valid_docs.groupBy("lang").agg(
            count("*").alias("rows"), approx_count_distinct("text").alias("texts")
        )
        languages = counts.orderBy(desc("rows"), "lang").take(max_languages + 1)
        if len(languages) > max_languages:
            raise ValueError(
                f"over {max_languages} languages need a smaller dictionary_bytes"
            )
        if not languages:
            return cls({})

        # Pre-filter so that only about twice the sample size is shuffled, regardless of a language's row count.
        text_counts = create_map(
            *[lit(value) for row in languages for value in (row.lang, row.texts)]
        )
        sample_key = xxhash64("text") / 2.0**64 + 0.5
        candidates = valid_docs.filter(
            sample_key * text_counts[col("lang")] <= 2 * docs_per_language + 30
        ).distinct()
        is_long = octet_length("text") > dictionary_bytes // 20
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(is_long, sample_key)
        )
        sample = candidates.select("lang", "text", rank.alias("place")).filter(
            col("place") <= docs_per_language
        )

        texts = sort_array(
            collect_list(
                struct("place", substring("text", 1, dictionary_bytes).alias("text"))
            )
        )
        content = substring(
            array_join(array_distinct(texts["text"]), "\n").cast("binary"),
            1,
            dictionary_bytes,
        )
        content_by_language = dict(sample.groupBy("lang").agg(content).collect())
        return cls(
            {
                row.lang: _normalize_text(content_by_language[row.lang]).encode()
                for row in languages
            }
        )

    def predict(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``margin`` and ``rejected``, based only on each row's full ``text``.

        ``margin`` is the fraction of bytes the best language saves over the runner-up, or over no dictionary
        for a single-language model. A row is ``rejected`` when its margin is below ``min_margin``. ``score``
        ranges from 0 to 1 and increases with the bytes saved. Ties go to the more frequent language, with margin 0.

        If the text is null or has no letters, or the model is empty, the row is labelled 'und' with score 0
        and rejected. Existing columns with the output names are overwritten, and all others are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _Compressors(self.dictionaries)
        )

        def classify(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    broadcast_model.value.classify, texts.cast(pa.binary()).to_pylist()
                ),
                _PREDICTION_TYPE,
            )

        predictions = add_computed_columns(
            docs, classify, "lang_pred string, score double, margin double", "text"
        )
        return predictions.withColumn(
            "rejected",
            (col("margin") < min_margin) | (col("lang_pred") == UNDETERMINED),
        )


class _Compressors:
    """A per-language compressor cache. Compressors cannot be pickled, so each worker creates its own lazily."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dictionaries
        self.compressors = {}

    def classify(self, raw: bytes | None) -> tuple[str, float, float]:
        text = _normalize_text(raw or b"")
        if not self.dictionaries or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        data = text.encode()
        chunks = [
            data[start : start + CHUNK_BYTES] + _PADDING
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        sizes = {
            language: self._size(chunks, language) for language in self.dictionaries
        }
        language = min(sizes, key=sizes.get)
        best = sizes.pop(language)
        runner_up = (
            min(sizes.values()) if sizes else max(best, self._size(chunks, None))
        )
        # Noise in the difference between two compressed sizes scales roughly with the square root of the size.
        return (
            language,
            math.tanh((runner_up - best) / math.sqrt(runner_up)),
            (runner_up - best) / runner_up,
        )

    def _size(self, chunks: list[bytes], language: str | None) -> int:
        if language not in self.compressors:
            self.compressors[language] = _create_compressor(
                self.dictionaries.get(language)
            )
        return sum(map(len, map(self.compressors[language].compress, chunks)))


def _create_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    if content is None:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_text(raw: bytes) -> str:
    """Decode and lowercase the text, prepending a space so that the first word matches like any other."""
    return " " + raw.decode(errors="ignore").lower()
