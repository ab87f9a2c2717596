"""Tests that line deduplication matches a pure Python reference after any sequence of inserts and deletes."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    text_of,
)
from tests.support.compare import to_sorted_rows
from tests.support.jobs import count_scanned_rows, count_shuffled_rows
from tillroll.llm import cuckoo, line_dedup, queries
from tillroll.llm.line_dedup import LineIndex

SHARED_LINE = "A line that many documents share."


def brute_force_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    keeper_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, keeper_ids.get(normalize(line), doc_id))
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def applied(spark, index: LineIndex, rows: list[tuple]) -> Counter:
    return Counter(
        to_sorted_rows(
            index.apply(documents(spark, rows)),
            "doc_id",
            "text",
            "n_lines",
            "n_dropped",
        )
    )


def generate_rows(doc_ids: range, n_distinct_lines: int) -> list[tuple]:
    rng = random.Random(doc_ids.start)
    return [
        (
            doc_id,
            "\n".join(text_of(rng.randrange(n_distinct_lines), 6) for _ in range(8)),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_inserts_deletes_and_reports_overflow():
    keys = pa.array([hashlib.md5(str(i).encode()).digest() for i in range(9000)])
    cuckoo_filter = cuckoo.CuckooFilter(bytes(1024 * cuckoo.SLOTS * 2))
    assert cuckoo_filter.insert(keys[:3700])
    cuckoo_filter.delete(keys[:1000])
    hits = cuckoo.might_contain(
        np.frombuffer(cuckoo_filter.to_bytes(), np.uint16).reshape(1, -1, cuckoo.SLOTS),
        keys,
    )
    assert hits[1000:3700].all() and hits.sum() < 2705
    assert not cuckoo_filter.insert(keys[3700:])


def test_handles_edge_cases_and_threshold_boundaries(spark):
    rows = [
        (10, f"{SHARED_LINE}\nown\n{SHARED_LINE}"),
        (11, f" \t{SHARED_LINE.upper()}\r\n"),
        (12, f"{SHARED_LINE}\n{SHARED_LINE}"),
    ]
    rows += [(doc_id, "é" * 19 + "\n" + "é" * 20) for doc_id in (20, 21, 22)]
    rows += [(30, "in two documents, of which one repeats")] * 2 + [
        (31, "in two documents, of which one repeats")
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, SHARED_LINE),
        (9, "\n".join([text_of(1, 300_000), *[SHARED_LINE] * 20_000])),
    ]
    index = LineIndex.build(documents(spark, rows))
    actual = applied(spark, index, rows)
    assert actual == brute_force_dedup(rows)
    assert {
        (10, "own", 3, 2),
        (11, "", 2, 1),
        (12, f"{SHARED_LINE}\n{SHARED_LINE}", 2, 0),
        (20, "é" * 19, 2, 1),
    } <= set(actual)
    assert (
        collect_by_id(index.apply(documents(spark, rows[:2])))[10].lost_keys == "extra"
    )


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    first_batch = generate_rows(range(40), 60)
    second_batch = generate_rows(range(40, 400), 700)
    updated_rows = generate_rows(range(5, 15), 60)
    empty_index = LineIndex.build(documents(spark, []))
    assert applied(spark, empty_index, []) == Counter()
    small_index = empty_index.insert(documents(spark, first_batch))
    assert small_index.filters.n_buckets == empty_index.filters.n_buckets

    small_index.insert(documents(spark, second_batch + updated_rows)).save(
        str(tmp_path / "index")
    )
    large_index = LineIndex.load(spark, str(tmp_path / "index"))
    current_rows = first_batch[:5] + updated_rows + first_batch[15:]
    assert large_index.filters.n_buckets > small_index.filters.n_buckets
    assert applied(
        spark, large_index, current_rows + second_batch
    ) == brute_force_dedup(current_rows + second_batch)

    pruned_index = large_index.delete(
        documents(spark, [*second_batch, (9999, None), (None, None)])
    )
    assert applied(spark, pruned_index, current_rows) == brute_force_dedup(current_rows)
    assert (
        pruned_index.filters.passing(large_index.counts).count()
        == pruned_index.counts.filter("n_docs >= 3").count()
    )
    assert applied(spark, small_index, first_batch) == brute_force_dedup(first_batch)


def test_result_is_unchanged_when_filters_exceed_broadcast_limit(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(cuckoo, "MAX_BROADCAST_BYTES", 0)
    rows = generate_rows(range(300), 900)
    assert applied(
        spark, LineIndex.build(documents(spark, rows)), rows
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("common_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_tasks(spark, cluster_like, common_id):
    rows = [
        (doc_id if doc_id % 2 else common_id, text)
        for doc_id, text in generate_rows(range(2000), 3000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    deduped_rows = (
        LineIndex.build(docs_df)
        .apply(docs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in deduped_rows) == brute_force_dedup(rows)
    assert max(Counter(row.task for row in deduped_rows).values()) < len(rows) / 4


def test_apply_scans_documents_once_without_shuffling_them(
    spark, cluster_like, tmp_path
):
    documents(spark, generate_rows(range(300), 900)).coalesce(1).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    total_dropped_df = LineIndex.build(docs_df).apply(docs_df).agg(F.sum("n_dropped"))
    assert (
        count_scanned_rows(total_dropped_df),
        count_shuffled_rows(total_dropped_df),
    ) == (300, 1)


def test_filter_false_positives_are_not_dropped(spark, monkeypatch):
    monkeypatch.setattr(
        cuckoo.ShardedFilter, "screen", lambda filters: lambda batch: batch
    )
    for rows in (generate_rows(range(300), 900), [(1, SHARED_LINE), (2, SHARED_LINE)]):
        assert applied(
            spark, LineIndex.build(documents(spark, rows)), rows
        ) == brute_force_dedup(rows)


@pytest.mark.parametrize("common_id", [None, 7])
def test_non_broadcast_keeper_lookup_matches_reference_and_handles_skew(
    spark, cluster_like, monkeypatch, common_id
):
    monkeypatch.setattr(line_dedup, "MAX_KEEPER_BYTES", 0)
    rows = [
        (doc_id if doc_id % 2 else common_id, text)
        for doc_id, text in generate_rows(range(2000), 3000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    deduped_rows = (
        LineIndex.build(docs_df)
        .apply(docs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in deduped_rows) == brute_force_dedup(rows)
    assert max(Counter(row.task for row in deduped_rows).values()) < len(rows) / 4


def test_repeated_lines_report_matches_reference_on_sample_corpus(spark, sample_shop):
    expected = brute_force_dedup(
        to_sorted_rows(
            queries.read_table(spark, sample_shop, "documents"), "doc_id", "text"
        )
    )
    digests = {
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in expected
    }
    assert set(to_sorted_rows(queries.repeated_lines(spark, sample_shop))) == digests
