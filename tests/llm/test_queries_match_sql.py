"""Tests that the text queries match their reference SQL on the sample corpus and an edge-case corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, text_of
from tests.support.compare import assert_matches_sql
from tests.support.jobs import started_ahead
from tillroll.llm import queries, queries_sql

REFERENCE_SQL = {
    "near_duplicates": queries_sql.NEAR_DUPLICATES,
    "repeated_lines": queries_sql.REPEATED_LINES,
    "contamination": queries_sql.CONTAMINATION,
    "archive_round_trip": queries_sql.ARCHIVE_RECORDS,
    "quality_verdicts": queries_sql.QUALITY_COUNTS,
}
EXCLUDED_COLUMNS = "kept", "failed_rules"


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write a synthetic edge-case corpus and return its directory.

    Covers chained near-duplicates, shared lines, short and overlapping benchmark items, and duplicate pages.
    """
    words = generate_words(1, 200)
    shared_line = text_of(2, 9)
    item_text = text_of(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 94]) for start in (0, 10, 20, 31)),
    ]
    texts += [
        f"{shared_line}\n{shared_line}",
        f"\t{shared_line.upper()} \r\nown",
        f"{item_text}\n{shared_line}",
        f"{item_text.title()}, {text_of(4, 500)}",
    ]
    benchmark_items = {
        9: item_text,
        10: item_text[: len(item_text) // 2],
        11: "X",
        12: None,
        13: "?!",
        14: "école no break",
    }
    pages = [None, "", *["é" * 500] * 3, *["e" * 999] * 2]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {
            "item_id": list(benchmark_items),
            "text": list(benchmark_items.values()),
        },
        "pages": {
            "page_id": range(len(pages)),
            "url": ["https://example.org/"] * len(pages),
            "html": pages,
        },
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_shop, awkward_corpus):
    def check_query(name: str) -> None:
        # Operators modify the session config at runtime, so each concurrent query needs its own session.
        session = spark.newSession()
        for data_dir in (awkward_corpus, sample_shop):
            assert_matches_sql(
                getattr(queries, name)(session, data_dir).drop(*EXCLUDED_COLUMNS),
                data_dir,
                REFERENCE_SQL[name],
            )

    with started_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
