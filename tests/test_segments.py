"""Tests for RFM segmentation, customer clustering and cohort retention."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.support.compare import to_sorted_rows
from tests.support.tables import append_input_files, line, create_sales_df
from tillroll.operators import rfm
from tillroll.plans import retention, segments


@pytest.mark.parametrize("partitions", [1, 37])
def test_rfm_scores_break_ties_by_customer_id_with_larger_buckets_first(
    spark, partitions
):
    sales_df = create_sales_df(
        spark, [line(n, customer=n) for n in range(7)]
    ).repartition(partitions)
    expected = [
        (n, score, score, score) for n, score in enumerate([1, 1, 2, 2, 3, 4, 5])
    ]
    assert (
        to_sorted_rows(rfm.segments(sales_df), "customer_id", *rfm.SCORES) == expected
    )


def test_rfm_segmentation_writes_segment_shares(spark, small_shop, output):
    segments_df = segments.rfm_segmentation(spark, small_shop, output.path)
    shares_pdf = output.table("segment_shares").read().toPandas().set_index("segment")
    assert shares_pdf["customer_count"].to_dict() == Counter(
        segment for (segment,) in to_sorted_rows(segments_df, "segment")
    )
    assert list(shares_pdf[["customer_share", "revenue_share"]].sum()) == pytest.approx(
        [1, 1]
    )


def test_reports_uncovered_scores_and_unreachable_rules(spark, data_dir, output):
    rules = [
        {"rule_id": 3, "segment_name": "reversed", "m_min": 4, "m_max": 2},
        {"rule_id": 2, "segment_name": "too narrow, too late", "r_min": 4},
        {"rule_id": 1, "segment_name": "broad", "r_min": 2},
    ]
    input_dir = append_input_files(
        data_dir,
        invoice_lines=[line(n, customer=n) for n in range(4)],
        segment_rules=rules,
    )
    df = segments.rfm_rule_segments(spark, input_dir, output.path)
    assert to_sorted_rows(df, "segment_name", "match_count") == [
        ("broad", 1),
        ("broad", 1),
        ("broad", 2),
        ("unmatched", 0),
    ]
    assert to_sorted_rows(output.table("dead_rules").read(), "rule_id") == [(2,), (3,)]
    assert (
        to_sorted_rows(output.table("uncovered_scores").read(), "r_score")
        == [(1,)] * 25
    )


def test_clusters_have_lower_inertia_than_fixed_segments(spark, habit_shop):
    clusters_pdf = segments.customer_clusters(spark, habit_shop).toPandas()
    log_features = np.log1p(clusters_pdf[list(segments.MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(clusters_pdf["cluster_id"]).mean()
    nearest_centroid = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == list(range(8))
    assert (nearest_centroid == clusters_pdf["cluster_id"]).mean() >= 0.97
    assert compute_inertia(clusters_pdf["cluster_id"]) < compute_inertia(
        (scaled_features > 0) @ [1, 2, 4]
    )


@pytest.mark.parametrize("prices", [["1.00"], ["1.00"] * 3, ["1.00", "9.00"] * 2])
def test_customers_with_identical_features_share_a_cluster(spark, data_dir, prices):
    input_dir = append_input_files(
        data_dir,
        invoice_lines=[
            line(n, customer=n, price=price) for n, price in enumerate(prices)
        ],
    )
    assignments = to_sorted_rows(
        segments.customer_clusters(spark, input_dir), "monetary", "cluster_id"
    )
    assert (len(assignments), len(set(assignments))) == (len(prices), len(set(prices)))


def test_first_cohort_is_excluded_and_unobserved_months_are_null(
    spark, data_dir, output
):
    purchases = [
        (1, "2024-01-10"),
        (1, "2024-03-10"),
        (2, "2024-02-01"),
        (2, "2024-02-20"),
        (2, "2024-04-01"),
    ]
    lines = [
        line(n, customer=customer_id, at=day)
        for n, (customer_id, day) in enumerate([*purchases, (3, "2024-02-05")])
    ]
    input_dir = append_input_files(data_dir, invoice_lines=lines)
    february = date(2024, 2, 1)

    retention_df = retention.cohort_retention(spark, input_dir, output.path)
    assert to_sorted_rows(retention_df) == [
        (february, 0, 2, 2, 1.0, False),
        (february, 2, 2, 1, 0.5, True),
    ]
    assert to_sorted_rows(
        retention.cohort_matrix(spark, input_dir), "m0", "m1", "m2", "m3"
    ) == [(1.0, 0.0, 0.5, None)]
    assert to_sorted_rows(output.table("customer_cohorts").read()) == [
        (1, date(2024, 1, 1)),
        (2, february),
        (3, february),
    ]
    assert to_sorted_rows(
        output.table("repurchase_rate").read(), "customer_count", "repeat_count"
    ) == [(3, 2)]
    funnel_df = output.table("lifecycle_funnel").read()
    assert dict(to_sorted_rows(funnel_df, "min_orders", "customer_count")) == {
        1: 3,
        2: 2,
        3: 1,
        5: 0,
        10: 0,
    }
