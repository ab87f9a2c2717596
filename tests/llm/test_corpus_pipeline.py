"""Test that each pipeline stage applies its changes and that clean documents reach the final output."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import collect_by_id, text_of, add_conflicting_columns
from tests.support.compare import to_sorted_rows
from tests.support.jobs import count_shuffled_rows
from tillroll.llm.queries import load_multilingual_vocabulary, read_table
from tillroll.operators import lookups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = text_of(1001, 30)
SHARED_LINE = text_of(1002, 10)
ORIGINAL = text_of(1003, 200)


def write_inputs(spark, input_dir, rows) -> str:
    docs = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "odd.name", lit(1)
    )
    docs.coalesce(2).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [(doc_id, text_of(doc_id, 120)) for doc_id in range(20)] + [
        (20, None),
        (21, ""),
        (22, "1234"),
    ]
    texts += [
        (doc_id, f"{text_of(doc_id, 120)}\n{SHARED_LINE}") for doc_id in (30, 31, 32)
    ]
    texts += [
        (41, ORIGINAL),
        (40, f"{ORIGINAL} ba"),
        (None, f"{ORIGINAL} ke"),
        *[(42, text_of(42, 99))] * 2,
    ]
    texts += [(50, f"{text_of(50, 120)} {ITEM}"), (50, text_of(51, 120))]
    texts += [(None, f"{ITEM} ba"), (None, text_of(52, 120))]
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in texts] + [
        (60, text_of(60, 200_000), None, "web", 1)
    ]
    input_dir = write_inputs(spark, tmp_path_factory.mktemp("corpus"), rows)
    corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    paths = [
        "documents.parquet",
        *(f"out/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(f"{input_dir}/{path}") for path in paths]


def test_each_stage_drops_only_expected_documents(stages):
    id_dfs = [stage_df.select("doc_id") for stage_df in stages]
    dropped_ids = [
        [doc_id for (doc_id,) in to_sorted_rows(before.exceptAll(after))]
        for before, after in zip(id_dfs, id_dfs[1:])
    ]
    assert dropped_ids == [[20, 21, 22], [], [41, 42, None], [50, None], []]


def test_preserves_schema_and_updates_derived_columns(stages):
    assert all(stage_df.dtypes == stages[0].dtypes for stage_df in stages[1:-1])
    cleaned_by_id = collect_by_id(stages[4])
    assert [SHARED_LINE in cleaned_by_id[doc_id].text for doc_id in (30, 31, 32)] == [
        False,
        False,
        True,
    ]
    assert all(
        (row.lang, row.n_chars, row.score) == ("xx", len(row.text), "extra")
        for row in cleaned_by_id.values()
    )


def test_final_stage_encodes_remaining_documents_losslessly(stages):
    encoded = stages[5].collect()
    decoded = (
        load_multilingual_vocabulary()
        .decode(pa.array([row.ids for row in encoded]))
        .to_pylist()
    )
    assert sorted(decoded) == sorted(row.text.encode() for row in stages[4].collect())
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in encoded)


def test_dropping_few_documents_does_not_shuffle_corpus(spark, cluster_like, tmp_path):
    texts = [ORIGINAL, ORIGINAL, ITEM, text_of(1, 50)]
    input_dir = write_inputs(
        spark,
        tmp_path,
        [(doc_id, text, "xx", None, None) for doc_id, text in enumerate(texts)],
    )
    docs = read_table(spark, input_dir, "documents")
    expected = {
        corpus_pipeline.drop_near_duplicates: {0, 2, 3},
        corpus_pipeline.drop_contaminated: {0, 1, 3},
    }
    for stage, ids in expected.items():
        result_df = stage(spark, docs, input_dir)
        assert count_shuffled_rows(result_df) == 0
        assert set(collect_by_id(result_df)) == ids


def test_salted_join_fallback_drops_documents_and_deduplicates_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    rows = [(1, ORIGINAL, "xx", f"site {i}", None) for i in range(300)]
    rows += [
        (doc_id, text, "xx", None, None)
        for doc_id, text in [(2, ORIGINAL), (None, ITEM), (None, text_of(1, 50))]
    ]
    input_dir = write_inputs(spark, tmp_path, rows)
    docs = read_table(spark, input_dir, "documents")
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, input_dir)
    assert to_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (1, "site 0"),
        (None, None),
        (None, None),
    ]
    clean_df = corpus_pipeline.drop_contaminated(spark, docs, input_dir)
    assert to_sorted_rows(clean_df, "text") == to_sorted_rows(
        docs.filter(col("text") != ITEM), "text"
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).isEmpty()
