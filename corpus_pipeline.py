"""From raw documents to token ids: language ID, line dedup, near duplicates, decontamination and encoding.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or call ``run``.

Each stage reads the output of the previous one. All but the last preserve their input columns,
regardless of name, and an empty input produces an empty output. Documents are keyed by both id and
text, so null and duplicate ids are safe. The keys of the documents to drop are broadcast if their
measured count is small enough; otherwise a salted join is used.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    min_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm import byte_bpe
from tillroll.llm.decontamination import compute_benchmark_overlap
from tillroll.llm.jaccard_join import find_near_duplicate_groups
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.line_dedup import LineIndex
from tillroll.llm.queries import in_fold, load_multilingual_vocabulary, read_table
from tillroll.llm.tasks import unnest_passthrough_columns, nest_passthrough_columns
from tillroll.operators.lookups import lookup_join
from tillroll.session import build_session
from tillroll.sources.scratch import materialise, new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by language ID: those with no letters or no clear best-matching language.

    The identifier is trained on three quarters of the labelled documents, and its predictions fill in null ``lang``.
    If the training split has no labels, every document that contains a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs.filter(~in_fold(2, 4)))
    if not identifier.dictionaries:
        return docs.filter(col("text").rlike(r"\p{L}"))
    accepted_df = identifier.predict(nest_passthrough_columns(docs)).filter(
        ~col("rejected")
    )
    return accepted_df.select(
        unnest_passthrough_columns(docs, lang=coalesce("rest.lang", "lang_pred"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one, and recompute ``n_chars``.

    No documents are dropped, even if their text ends up empty. Null text becomes an empty string.
    """
    deduplicated_df = LineIndex.build(docs).apply(nest_passthrough_columns(docs))
    return deduplicated_df.select(
        unnest_passthrough_columns(docs, n_chars=length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts with no words are never grouped."""
    keyed_df = nest_passthrough_columns(docs).withColumn("doc_id", _doc_id_sort_order())
    groups_df = find_near_duplicate_groups(keyed_df)
    is_canonical = col("doc_id") == col("component_id")
    duplicates_df = materialise(
        groups_df.groupBy("doc_id", "component_id")
        .count()
        .filter(~is_canonical | (col("count") > 1))
    )
    deduplicated_df = lookup_join(
        keyed_df,
        duplicates_df.select("doc_id"),
        "doc_id",
        "left_anti",
        keys_from=groups_df,
    )

    repeated_canonical_keys_df = duplicates_df.filter(is_canonical).select("doc_id")
    if not repeated_canonical_keys_df.isEmpty():
        duplicates_by_key = lookup_join(
            keyed_df,
            repeated_canonical_keys_df,
            "doc_id",
            "left_semi",
            keys_from=groups_df,
        ).groupBy("doc_id")
        deduplicated_df = deduplicated_df.union(
            duplicates_by_key.agg(F.min("text"), min_by("rest", to_json("rest")))
        )
    return deduplicated_df.select(unnest_passthrough_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table in ``sf_dir``."""
    keyed_df = nest_passthrough_columns(docs).withColumn("doc_id", _doc_id_sort_order())
    overlap_df = compute_benchmark_overlap(
        keyed_df, read_table(spark, sf_dir, "benchmark")
    )
    flags_df = materialise(overlap_df.select("doc_id", "contaminated"))
    clean_df = lookup_join(
        keyed_df,
        flags_df.filter("contaminated").select("doc_id"),
        "doc_id",
        "left_anti",
        keys_from=flags_df,
    )
    return clean_df.select(unnest_passthrough_columns(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    round_trip_df = byte_bpe.round_trip(
        nest_passthrough_columns(docs), load_multilingual_vocabulary()
    )
    output_struct = (
        col("rest")
        .withField("ids", col("ids"))
        .withField("n_tokens", size("ids").cast("long"))
        .withField(
            "lossless", col("decoded") == coalesce("text", lit("")).cast("binary")
        )
    )
    return round_trip_df.select(output_struct.alias("result")).select("result.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to a new subdirectory of ``output_dir`` (default: a scratch directory).
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _doc_id_sort_order() -> Column:
    """Build a composite key of id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder that gets one new subfolder per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
