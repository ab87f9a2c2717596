"""Test basket analysis against hand-written cases, brute-force counts and MLlib's FP-growth."""

import csv
import tracemalloc
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sort_array

from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.support.jobs import REFERENCE_SQL
from tests.support.tables import append_input_files, line, create_sales_df
from tillroll.jobs import JOBS
from tillroll.operators import cooccurrence, itemsets, rules
from tillroll.operators.baskets import build_baskets
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import count_cooccurrences
from tillroll.plans import baskets
from tillroll.sources.sales import read_sales


def make_basket_lines(*basket_items) -> list[dict]:
    return [
        line(invoice, code)
        for invoice, codes in enumerate(basket_items)
        for code in codes
    ]


def make_basket_batch(items: np.ndarray, groups: int = 1) -> pa.RecordBatch:
    """Build a record batch with one basket per row of the item matrix."""
    item_lists = pa.ListArray.from_arrays(
        np.arange(len(items) + 1) * items.shape[1], items.ravel()
    )
    return pa.record_batch(
        {"group": [str(row % groups) for row in range(len(items))], "items": item_lists}
    )


def assert_counts_within_memory_limit(
    batches: list[pa.RecordBatch], pairs: int
) -> None:
    tracemalloc.start()
    try:
        count_batches = cooccurrence._count_partition(
            batches, 0.0, cooccurrence.CHUNK_BYTES
        )
        assert (
            sum(batch["basket_count"].to_numpy().sum() for batch in count_batches)
            == pairs
        )
        assert tracemalloc.get_traced_memory()[1] < 40 * 2**20
    finally:
        tracemalloc.stop()


def test_support_confidence_and_lift(spark):
    rules_df = rules.mine_pair_rules(
        create_sales_df(spark, make_basket_lines("AB", "AAB", "AC", "B")),
        Fraction(1, 2),
    )
    assert to_sorted_rows(
        rules_df, "antecedent", "consequent", "support", "confidence", "lift"
    ) == [
        ("A", "B", 0.5, 2 / 3, 8 / 9),
        ("B", "A", 0.5, 2 / 3, 8 / 9),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 2**20])
def test_cooccurrence_counts_match_brute_force_for_any_chunk_size(
    spark, cluster_like, chunk_bytes
):
    rng = Random(3)
    rows = [
        (rng.choice("xy"), sorted(rng.sample(range(300), rng.choice([0, 1, 3, 9]))))
        for _ in range(900)
    ]
    rows.append(("x", list(range(300))))
    expected = Counter(
        (group, *pair)
        for group, items in rows
        for pair in combinations_with_replacement(items, 2)
    )
    df = spark.createDataFrame(rows, "group string, items array<bigint>").repartition(2)
    assert {
        row[:3]: row[3]
        for row in to_sorted_rows(count_cooccurrences(df, chunk_bytes=chunk_bytes))
    } == expected


def test_frequent_itemsets_match_fp_growth(spark, awkward_shop):
    sales_df = read_sales(spark, awkward_shop)
    expected_df = (
        FPGrowth(itemsCol="stock_codes", minSupport=0.01)
        .fit(build_baskets(sales_df))
        .freqItemsets
    )
    actual_df = itemsets.mine_frequent_itemsets(sales_df, Fraction(1, 100), at_least=1)
    assert_same_rows(
        actual_df.select("stock_codes", "basket_count"),
        expected_df.select(sort_array("items"), "freq"),
    )


def test_finds_all_subsets_of_large_frequent_itemset(spark):
    itemsets_df = itemsets.with_maximal_flag(
        itemsets.mine_frequent_itemsets(
            create_sales_df(spark, make_basket_lines(*["ABCDEFG"] * 10))
        )
    )
    assert Counter(to_sorted_rows(itemsets_df, "is_maximal")) == {
        (True,): 1,
        (False,): 2**7 - 2,
    }


@pytest.mark.parametrize("name", ["item_support", "order_totals"])
def test_splitting_large_invoices_preserves_results(
    spark, awkward_shop, monkeypatch, name
):
    monkeypatch.setattr("tillroll.operators.baskets.MAX_LINES_PER_PART", 3)
    assert_matches_sql(
        JOBS[name](spark, awkward_shop), awkward_shop, REFERENCE_SQL[name]
    )


def test_rule_stability_skips_products_missing_from_old_period(spark):
    base_lines = [line(1, "A"), line(1, "B", at="2025-01-01")]
    # Enumerating this basket's product pairs would take 450 million steps.
    large_basket = [
        line(2, code, at="2025-01-01") for code in ["A", *map(str, range(30_000))]
    ]
    stability_df = rules.evaluate_stability(
        create_sales_df(spark, base_lines + large_basket), split=date(2024, 12, 1)
    )
    assert to_sorted_rows(
        stability_df, "antecedent", "old_count", "new_count", "new_confidence"
    ) == [
        ("A", 1, 0, 0.0),
        ("B", 1, 0, None),
    ]


def test_oversize_basket_is_reported_without_truncation(spark, data_dir, output):
    codes = [f"P{n}" for n in range(101)]
    shop = append_input_files(
        data_dir, invoice_lines=make_basket_lines(codes, codes[1:])
    )
    assert to_sorted_rows(
        baskets.order_baskets(spark, shop, output.path), "invoice", "item_count"
    ) == [("0", 101), ("1", 100)]
    assert to_sorted_rows(
        output.table("oversize_baskets").read(), "invoice", "stock_codes"
    ) == [("0", sorted(codes))]


def test_long_chains_form_one_component_each(spark):
    edges = [*pairwise(range(300)), *pairwise(range(1000, 1003))]
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], "one int, other int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component")
    )
    assert to_sorted_rows(components_df) == [(0, 300), (1000, 3)]


def test_export_overwrites_report_and_round_trips_in_rank_order(
    spark, data_dir, output
):
    title = ' Mug, 4" "café"\nlarge\\'
    append_input_files(
        data_dir, stock_catalog=[{"entry_id": 1, "stock_code": "C", "title": title}]
    )
    for lines in (make_basket_lines("AB", "AB"), make_basket_lines("", "", "CD")):
        baskets.top_rules_export(
            spark, append_input_files(data_dir, invoice_lines=lines), output.path
        )
    with Path(output.path, "top_rules_report.csv").open(
        encoding="utf-8", newline=""
    ) as report:
        exported = [
            (row["rule_rank"], row["antecedent"], row["antecedent_title"])
            for row in csv.DictReader(report)
        ]
    assert exported == [
        ("1", "C", title),
        ("2", "D", ""),
        ("3", "A", ""),
        ("4", "B", ""),
    ]


def test_basket_rules_writes_all_rules_and_top_100_by_lift(spark, awkward_shop, output):
    baskets.basket_rules(spark, awkward_shop, output.path)
    lifts = sorted(
        (
            lift
            for (lift,) in to_sorted_rows(output.table("basket_rules").read(), "lift")
        ),
        reverse=True,
    )
    with Path(output.path, "top_rules.csv").open(
        encoding="utf-8", newline=""
    ) as report:
        assert (
            [float(row["lift"]) for row in csv.DictReader(report)]
            == lifts[:100]
            != lifts
        )


def test_memory_is_bounded_for_many_baskets_across_groups():
    batch = make_basket_batch(np.arange(50_000).reshape(-1, 5) % 1000, groups=301)
    assert_counts_within_memory_limit([batch] * 60, pairs=600_000 * 15)


def test_memory_is_bounded_for_many_baskets_in_one_group():
    batch = make_basket_batch(np.arange(50_000).reshape(-1, 5) % 1000)
    assert_counts_within_memory_limit([batch] * 60, pairs=600_000 * 15)


def test_batch_of_large_baskets_is_counted_in_chunks():
    batch = make_basket_batch(np.arange(1_000_000).reshape(-1, 100) % 1000)
    assert_counts_within_memory_limit([batch], pairs=10_000 * 5050)


def test_memory_is_bounded_for_many_brand_baskets():
    batch = make_basket_batch(np.tile(["Alder", "Birch", "Cedar"], (10_000, 1)))
    assert_counts_within_memory_limit([batch] * 100, pairs=1_000_000 * 6)


def test_memory_is_bounded_for_high_group_cardinality():
    batch = make_basket_batch(np.arange(30_000).reshape(-1, 3) % 900, groups=10_000)
    assert_counts_within_memory_limit([batch] * 80, pairs=800_000 * 6)


def test_memory_is_bounded_when_one_product_is_in_every_basket():
    batch = make_basket_batch(
        np.insert(1 + np.arange(40_000).reshape(-1, 4) % 1000, 0, 0, axis=1)
    )
    assert_counts_within_memory_limit([batch] * 60, pairs=600_000 * 15)
