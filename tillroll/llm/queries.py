"""Queries that run each operator on the full ``documents``, ``pages`` and ``benchmark`` tables of a data directory.

The results are compact reports, with digests in place of long texts. Call the operators directly
to get the texts, ids and files themselves.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    inline_outer,
    lit,
    sha2,
    size,
    sort_array,
)

from tillroll.llm import byte_bpe, warc
from tillroll.llm.decontamination import compute_benchmark_overlap
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.jaccard_join import find_near_duplicate_groups
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.language_model import LanguageModel
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.line_dedup import LineIndex
from tillroll.llm.quality_rules import BASE_RULES, apply_quality_rules
from tillroll.sources.inputs import input_path
from tillroll.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return byte_bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines deduplication drops from each document, with a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = LineIndex.build(docs).apply(docs)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's license matches with coverage and span, or one row with null match fields if it has none."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        inline_outer("matches"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams, and a digest of the matching item ids."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    item_cols = size("items").cast("long").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to a new directory (a scratch path by default) and report the records read back."""
    pages = read_table(spark, data_dir, "pages")
    records = warc.read_warc(
        warc.write_warc(pages, archive_dir or new_scratch_path(spark))
    )
    id_type = pages.schema["page_id"].dataType
    refers_to = col("refers_to_page_id").cast(id_type).alias("refers_to")
    return records.select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the default quality rules, and flag those that fail a base rule."""
    quality = apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, with a tenth of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
