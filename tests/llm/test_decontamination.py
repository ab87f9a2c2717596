"""Test decontamination against a brute-force lookup of every n-gram at every position."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tillroll.llm import decontamination, queries

BENCHMARK_ITEM = " ".join(f"item{number}" for number in range(15))


def brute_force_overlap(rows: list[tuple], items: list[tuple]) -> Counter:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index, result = defaultdict(set), Counter()
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        result[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(matched_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return result


def collect_overlap(spark, rows: list[tuple], items: list[tuple]) -> Counter:
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    overlap_rows = decontamination.compute_benchmark_overlap(
        documents(spark, rows), benchmark_df
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in overlap_rows
    )


def test_edge_case_rows_and_threshold_boundaries(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, "Short, ITEM!"),
        (None, "nameless"),
        (4, None),
        (5, "?!"),
    ]
    ngram = " ".join(BENCHMARK_ITEM.split()[:13])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{ngram} {text_of(1, 247)}"),
        (11, f"{ngram} {text_of(1, 248)}"),
    ]
    rows += [
        (12, ngram.rpartition(" ")[0]),
        (13, "item12 item13"),
        (14, BENCHMARK_ITEM.upper().replace(" ", "_\n")),
    ]
    rows += [
        (None, "nameless"),
        (15, "a short item"),
        (15, "a short item"),
        (15, "a shorter item"),
    ]
    rows.append((16, f"{text_of(2, 300_000)} {BENCHMARK_ITEM}"))
    actual = collect_overlap(spark, rows, items)
    assert actual == brute_force_overlap(rows, items)
    assert {
        (10, 260, 13, (1, 2), True),
        (11, 261, 13, (1, 2), False),
        (12, 12, 0, (), False),
    } <= set(actual)


def test_two_word_vocabulary_matches_brute_force_with_saturated_prefilter(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", 64)
    monkeypatch.setattr(decontamination, "SCREEN_BITS_PER_TOKEN", 64)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(80))))
        for doc_id in range(150)
    ]
    items = [
        (size, " ".join(rng.choices("ab", k=size)))
        for size in (4, 5, 6, 9, 12, 13, 14, 40)
    ]
    assert collect_overlap(spark, rows, items) == brute_force_overlap(rows, items)


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_overlap(spark, [(1, BENCHMARK_ITEM)], []) == Counter(
        [(1, 15, 0, (), False)]
    )
    assert collect_overlap(spark, [], [(1, BENCHMARK_ITEM)]) == Counter()


def test_contamination_report_matches_brute_force_on_sample_corpus(spark, sample_shop):
    rows = to_sorted_rows(
        queries.read_table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    items = to_sorted_rows(queries.read_table(spark, sample_shop, "benchmark"))
    expected = {
        (
            *leading_fields,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *leading_fields, item_ids, contaminated in brute_force_overlap(rows, items)
    }
    assert set(to_sorted_rows(queries.contamination(spark, sample_shop))) == expected
    assert any(row[-1] for row in expected)
