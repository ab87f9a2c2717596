"""Tests of each job's tie-breaking and boundary conditions against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support.compare import to_sorted_rows
from tests.support.tables import append_input_files, make_feed_line, line
from tillroll.jobs import JOBS
from tillroll.operators import forecasting


@pytest.fixture
def run(spark, data_dir):
    return lambda name, lines, **tables: JOBS[name](
        spark, append_input_files(data_dir, invoice_lines=lines, **tables)
    )


def make_monthly_sales(quantities: list[int]) -> list[dict]:
    """Build one sale per month starting in December 2020, plus one in a trailing incomplete month."""
    months = [
        date(2020 + (11 + offset) // 12, (11 + offset) % 12 + 1, 1)
        for offset in range(len(quantities) + 1)
    ]
    return [
        line(at=month, quantity=quantity)
        for month, quantity in zip(months, [*quantities, 1], strict=True)
    ]


def test_report_breaks_product_ties_lexicographically_and_customer_ties_numerically(
    run,
):
    lines = [
        line(1, code=str(n), customer=n, at="2024-01-14", country=None)
        for n in range(1, 22)
    ]
    report_df = run("business_report", lines)
    labels = set(to_sorted_rows(report_df, "question", "label"))
    candidate_labels = {
        (question, str(n)) for question in ("product", "customer") for n in range(1, 22)
    }
    assert candidate_labels - labels == {("product", "9"), ("customer", "21")}
    other_labels = {
        ("total", "all"),
        ("buyer", "known"),
        ("month", "2024-01"),
        ("weekday", "7"),
        ("country", "Unknown"),
    }
    assert labels - candidate_labels == other_labels
    assert set(to_sorted_rows(report_df, "order_count")) == {(1,)}


def test_mart_counts_split_order_once_and_distinguishes_null_country_from_subtotal(run):
    mart_df = run(
        "dashboard_mart", [line(country=None), line(customer=None, price="3.00")]
    )
    assert set(
        to_sorted_rows(
            mart_df,
            "grain",
            "country",
            "is_known",
            "order_count",
            "customer_count",
            "avg_order_value",
        )
    ) == {
        ("month_country_known", None, True, 1, 1, 1.0),
        ("month_country_known", "Norland", False, 1, 0, 3.0),
        ("month_country", None, None, 1, 1, 1.0),
        ("month_country", "Norland", None, 1, 0, 3.0),
        ("month", None, None, 1, 1, 4.0),
        ("total", None, None, 1, 1, 4.0),
    }


def test_winback_offer_requires_sale_within_90_days_and_breaks_ties_by_lowest_code(run):
    high_value = [line(1, code, price="10.00") for code in "ABCC"] + [
        line(2, "A", price="40.00", customer=2)
    ]
    recent = [line(n, "Z", customer=n, at="2024-12-31") for n in (3, 4, 5)]
    last_sold = {"A": "2024-10-02", "B": "2024-10-03", "C": "2024-12-01"}
    result_df = run(
        "winback_list",
        high_value
        + recent
        + [line(9, code, customer=None, at=day) for code, day in last_sold.items()],
    )
    assert to_sorted_rows(result_df, "customer_id", "list_rank", "offer_code") == [
        (1, 1, "B"),
        (2, 2, None),
    ]


def test_cross_sell_offers_require_lift_above_one_and_break_ties_by_code(run):
    history = [line(1, code) for code in "ABCDEFX"] + [line(2, "X")]
    carts = [
        make_feed_line(1, invoice=7, code="B"),
        make_feed_line(2, invoice=7, code="D"),
        make_feed_line(3, invoice=8, code="X"),
    ]
    offers_df = run("cross_sell_offers", history, line_feed=carts)
    assert to_sorted_rows(offers_df) == [
        ("7", 1, "A", "B", 1.0),
        ("7", 2, "C", "B", 1.0),
        ("7", 3, "E", "B", 1.0),
    ]


def test_final_residual_updates_level_trend_and_season_by_smoothing_weights(run):
    # A residual of +100 adds 30 to the level, 1.5 to the trend and 14 to December's seasonal component.
    forecasts = dict(
        to_sorted_rows(
            run("holt_winters_forecast", make_monthly_sales([10] * 24 + [110])),
            "month_start",
            "forecast",
        )
    )
    assert [forecasts[date(2023, 1, 1)], forecasts[date(2023, 12, 1)]] == pytest.approx(
        [41.5, 72]
    )


def test_censored_customer_is_at_risk_on_censoring_day(run):
    days = {
        1: ["01-31", "02-01"],
        2: ["02-01", "02-01", "02-11"],
        3: ["02-11"],
        4: ["02-01"],
        None: ["02-21"],
    }
    curve_df = run(
        "second_purchase_curve",
        [
            line(customer=customer, at=f"2024-{day}")
            for customer in days
            for day in days[customer]
        ],
    )
    assert to_sorted_rows(curve_df) == [
        (10, 3, 1, 1, pytest.approx(2 / 3)),
        (20, 1, 0, 1, pytest.approx(2 / 3)),
    ]


def test_customer_leaves_rolling_window_after_12_months(run):
    purchases = [
        (1, "2023-01-31"),
        (2, "2023-01-01"),
        (2, "2023-02-28"),
        (2, "2024-01-01"),
    ]
    result_df = run(
        "monthly_customer_flow",
        [line(customer=customer, at=day) for customer, day in purchases],
    )
    metrics_by_month = {
        str(month): metrics for month, *metrics in to_sorted_rows(result_df)
    }
    assert metrics_by_month["2023-01-01"] == [2, 2, 0, 0, 0, 2, True]
    assert metrics_by_month["2023-02-01"] == [1, 0, 1, 0, 1, 2, False]
    assert metrics_by_month["2023-12-01"] == [0, 0, 0, 0, 0, 2, False]
    assert metrics_by_month["2024-01-01"] == [1, 0, 0, 1, 0, 1, False]


def test_line_sent_exactly_at_cutoff_counts_as_leakage(run):
    feed = [
        make_feed_line(1, "2025-12-31 23:59:59", at="2025-12-31", customer=1),
        *[make_feed_line(2, "2026-01-01", at="2025-12-31", customer=2)] * 2,
        make_feed_line(3, "2026-01-01", at="2025-12-31", customer=3),
        make_feed_line(4, "2025-12-31", at="2026-01-01", customer=4),
    ]
    assert to_sorted_rows(
        run("churn_leakage_audit", [line(customer=3)], line_feed=feed)
    ) == [
        (1, 0, 0.0, 1.0, 1, datetime(2025, 12, 31), "clean"),
        (2, 1, 1.0, 0.0, 0, None, "list_leak"),
        (3, 1, 1.0, 1.0, 1, datetime(2024, 1, 15), "feature_leak"),
    ]


def test_seasonal_indices_use_calendar_month_and_latest_catalog_entry(run):
    catalog_entries = [
        {"entry_id": 1, "stock_code": "A", "category": "Old"},
        {"entry_id": 2, "stock_code": "A"},
    ]
    indices_df = run(
        "seasonal_indices",
        make_monthly_sales(([13] + [1] * 11) * 2),
        stock_catalog=catalog_entries,
    )
    assert set(to_sorted_rows(indices_df, "category")) == {("Unknown",)}
    expected = dict.fromkeys(range(1, 12), 0.5) | {12: 6.5}
    assert dict(
        to_sorted_rows(indices_df, "month_of_year", "seasonal_index")
    ) == pytest.approx(expected)


def test_segment_migration_includes_start_date_and_excludes_end_date(run):
    lines = [line(n, customer=n, at="2024-11-30 23:59:59") for n in range(1, 5)]
    lines += [
        line(5, customer=5, at="2024-12-01", price="0.50"),
        line(6, customer=6, at="2025-12-01"),
    ]
    assert to_sorted_rows(run("rfm_segment_migration", lines)) == [
        ("000", "000", 2, pytest.approx(2 / 3), 0.0),
        ("000", "001", 1, pytest.approx(1 / 3), 0.0),
        ("111", "111", 1, 1.0, 0.0),
        ("none", "110", 1, 1.0, 0.5),
    ]


def test_holdout_comparison_prefers_exact_forecast_over_near_exact(spark):
    history = ([1e7] * 11 + [1e7 + 0.01]) * 3
    schema = "id int, history array<double>, first_month int, month_count int"
    series_df = spark.createDataFrame([(1, history, 0, 36)], schema)
    assert set(
        to_sorted_rows(
            forecasting.compare_on_holdout(series_df).filter("is_best"), "method"
        )
    ) == {("seasonal_naive",)}
