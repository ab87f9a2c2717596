"""Test that language ID is accurate on held-out documents and rejects text it cannot classify."""

import zlib

import pytest

from tests.llm.corpus import collect_by_id, documents, text_of, add_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.language_id import LanguageIdentifier

SYLLABLES = {"aa": "ba ke di fo gu la", "zz": "schü wy xor qö zvi jä"}


def create_labelled_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, text_of(n, 80, syllables=SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "zz", "zz"] * 20)
    ]
    return create_labelled_df(
        spark,
        [
            *rows,
            rows[0],
            (None, "ba ke", "aa"),
            (70, None, "empty"),
            (71, "text", None),
        ],
    )


def test_identifies_held_out_documents_in_sample_corpus(spark, sample_shop):
    labels_by_id = collect_by_id(
        queries.read_table(spark, sample_shop, "documents").select("doc_id", "lang")
    )
    predictions = queries.languages(spark, sample_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == labels_by_id[row.doc_id].lang for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_edge_case_rows_ties_and_unseen_languages(spark, training):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        (4, "漢字と仮名"),
        (None, text_of(99, 30, syllables=SYLLABLES["zz"])),
    ]
    rows += [(5, text_of(98, 300_000, syllables=SYLLABLES["aa"]).upper())] * 2
    predictions_df = LanguageIdentifier.fit(training).predict(documents(spark, rows))
    actual = [
        (row.lang_pred, round(row.score), row.rejected)
        for row in predictions_df.collect()
    ]
    assert (
        actual
        == [("und", 0, True)] * 3
        + [("zz", 0, True), ("zz", 1, False)]
        + [("aa", 1, False)] * 2
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    dictionaries = [
        LanguageIdentifier.fit(training.repartition(n), 5, 1000).dictionaries
        for n in (1, 7)
    ]
    assert dictionaries[0] == dictionaries[1] and list(dictionaries[0]) == ["zz", "aa"]
    assert all(len(content) <= 1001 for content in dictionaries[0].values())


def test_duplicate_rows_do_not_affect_dictionaries(spark):
    rows = [(n, text_of(n, 20, syllables=SYLLABLES["zz"]), "zz") for n in range(8)]
    rows.append((8, text_of(8, 20, syllables=SYLLABLES["aa"]), "aa"))
    duplicates = [rows[-1]] * 3000 + [(n, *rows[0][1:]) for n in range(10, 4000)]
    baseline, with_duplicates = (
        LanguageIdentifier.fit(create_labelled_df(spark, training_rows), 5).dictionaries
        for training_rows in (rows, rows + duplicates)
    )
    assert with_duplicates == baseline and baseline["zz"].count(b"\n") == 4


def test_handles_single_language_or_empty_training_set(spark, training):
    docs = documents(
        spark, [(1, text_of(99, 30, syllables=SYLLABLES["aa"])), (2, "漢字と仮名")]
    )
    monolingual_model = LanguageIdentifier.fit(training.filter("lang = 'aa'"))
    assert [
        (row.lang_pred, row.rejected)
        for row in monolingual_model.predict(docs).collect()
    ] == [("aa", False), ("aa", True)]
    assert {
        row.lang_pred
        for row in LanguageIdentifier.fit(create_labelled_df(spark, []))
        .predict(docs)
        .collect()
    } == {"und"}
    assert monolingual_model.predict(documents(spark, [])).isEmpty()
