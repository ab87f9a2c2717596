"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from tests.support.compare import to_sorted_rows, run_duckdb
from tests.support.jobs import REFERENCE_SQL
from tillroll.plans import baskets, business, dashboard, quality, segments
from tillroll.plans.dashboard_sql import EXACT_SKETCH_ROLLUPS

RANK_ERROR = 0.002


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def is_quantile(estimate: float, values: np.ndarray, fraction: float) -> bool:
    tolerance = RANK_ERROR + 1 / len(values)
    return (values < estimate).mean() <= fraction + tolerance and (
        values > estimate
    ).mean() <= 1 - fraction + tolerance


def test_approx_profile_is_within_error_bounds(spark, shop):
    lines = run_duckdb(
        shop, "SELECT * REPLACE (price::DOUBLE AS price) FROM invoice_lines"
    ).to_pandas()
    profile = quality.profile_approx(spark, shop).collect()
    assert [row.column_name for row in profile] == list(lines.columns)
    for name, row_count, null_count, distinct_estimate, median in profile:
        values = lines[name].dropna()
        assert (row_count, null_count) == (len(lines), len(lines) - len(values))
        assert distinct_estimate == approx_count(len(set(values)))
        assert (
            is_quantile(median, values, 0.5)
            if name in ("quantity", "price")
            else median is None
        )


def test_sketch_rollups_are_within_error_bounds(spark, shop):
    assert {
        row[:2]: row[2:]
        for row in to_sorted_rows(dashboard.distinct_sketch_mart(spark, shop))
    } == {
        (grain, label): (
            pytest.approx(revenue),
            approx_count(orders),
            approx_count(customers),
        )
        for grain, label, revenue, orders, customers in to_sorted_rows(
            run_duckdb(shop, EXACT_SKETCH_ROLLUPS)
        )
    }


def test_order_value_quantiles_are_within_error_bounds(spark, shop):
    sql = f"SELECT date_trunc('month', order_ts)::DATE AS month, is_known, order_value FROM ({REFERENCE_SQL['order_totals']})"
    groups = dict(
        list(
            run_duckdb(shop, sql)
            .to_pandas()
            .groupby(["month", "is_known"])["order_value"]
        )
    )
    for month, is_known, order_count, *estimates in to_sorted_rows(
        business.order_value_quantiles_approx(spark, shop)
    ):
        values = groups.pop((month, is_known))
        assert order_count == len(values)
        assert all(map(is_quantile, estimates, [values] * 3, [0.5, 0.9, 0.99]))
    assert not groups


def test_approx_rfm_scores_are_within_error_bounds(spark, shop):
    scored = segments.rfm_scores_approx(spark, shop).toPandas()
    assert len(scored) == len(run_duckdb(shop, REFERENCE_SQL["rfm_segmentation"]))
    tolerance = RANK_ERROR + 1 / len(scored)
    for metric_col, score_col in {
        "last_date": "r_score",
        "frequency": "f_score",
        "monetary": "m_score",
    }.items():
        fraction_below = (scored[metric_col].rank(method="min") - 1) / len(scored)
        min_score, max_score = (
            (1 + 5 * (fraction_below + shift) // 1).clip(1, 5)
            for shift in (-tolerance, tolerance)
        )
        assert scored[score_col].between(min_score, max_score).all()
        assert scored.groupby(metric_col)[score_col].nunique().max() == 1


def test_approx_frequent_pairs_are_within_error_bounds(spark, shop, cluster_like):
    exact = to_sorted_rows(
        run_duckdb(shop, REFERENCE_SQL["basket_rules"]),
        "antecedent",
        "consequent",
        "support",
    )
    supports = {
        (first, second): support for first, second, support in exact if first < second
    }
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_rows(baskets.frequent_pairs_approx(spark, shop))
    }
    assert (
        estimates.keys()
        >= {pair for pair, support in supports.items() if support >= 0.012}
        != set()
    )
    assert all(
        0 <= supports[pair] - estimate <= 0.0015 and estimate >= 0.0105
        for pair, estimate in estimates.items()
    )
