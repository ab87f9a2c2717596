"""Test sales metrics on datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.support.compare import to_sorted_rows, run_duckdb
from tests.support.jobs import REFERENCE_SQL
from tests.support.tables import (
    append_input_files,
    line,
    create_lines_df,
    create_sales_df,
)
from tillroll.operators import customers, kpis, orders, questions, returns
from tillroll.plans import business, dashboard, quality
from tillroll.sources.sales import read_sales


def test_overview_counts_lines_and_orders_separately(spark):
    sales_df = create_sales_df(
        spark, [line(1), line(1), line(1, "B"), line(2, customer=None)]
    )
    metrics = to_sorted_rows(
        kpis.compute_overview(sales_df),
        "line_count",
        "order_count",
        "customer_count",
        "avg_order_value",
    )
    assert metrics == [(4, 2, 1, 2.0)]


def test_revenue_is_exact_at_schema_limits(spark):
    sales_df = create_sales_df(
        spark,
        [line(quantity=2**31 - 1, price="99999999.99")] * 3 + [line(price="0.01")],
    )
    ((revenue,),) = to_sorted_rows(kpis.compute_overview(sales_df), "revenue")
    assert revenue * 100 == 3 * (2**31 - 1) * 9999999999 + 1


def test_order_is_known_if_any_line_has_customer_id(spark):
    sales_df = create_sales_df(
        spark,
        [
            line(1, price="9.00"),
            line(1, customer=None),
            line(2, price="30.00", customer=None),
        ],
    )
    assert to_sorted_rows(
        orders.compare_buyer_types(sales_df), "buyer", "value_ratio"
    ) == [("anonymous", 3.0), ("known", 1.0)]


def test_pareto_top_80_ends_when_cumulative_share_reaches_80_percent(spark):
    sales_df = create_sales_df(
        spark, [line(n, customer=n, price="0.10" if n else "0.70") for n in range(4)]
    )
    assert dict(
        to_sorted_rows(
            customers.compute_pareto_curve(sales_df), "customer_id", "in_top_80"
        )
    ) == {n: n < 2 for n in range(4)}


def test_return_matches_latest_purchase_as_of_return_time(spark):
    purchases = [
        line(invoice, at=date(2024, 1, day))
        for invoice, day in {1: 1, 10: 5, 9: 5, 4: 6}.items()
    ]
    credit_notes = [
        line("C1", quantity=-1, at="2024-01-05"),
        line("C2", quantity=-1, at="2023-12-31"),
    ]
    matched_df = returns.match_returns_to_purchases(
        create_lines_df(spark, purchases + credit_notes)
    )
    assert to_sorted_rows(matched_df, "invoice", "sale_invoice", "days_between") == [
        ("C1", "9", 0),
        ("C2", None, None),
    ]


def test_cleaning_impact_reports_orders_and_revenue_per_policy(spark, data_dir):
    lines = [
        line(1),
        line(1),
        line(2, price="10.00", customer=None),
        line("C3", quantity=-1, price="0.50"),
    ]
    impact_df = quality.cleaning_impact(
        spark, append_input_files(data_dir, invoice_lines=lines)
    )
    assert to_sorted_rows(impact_df, "policy", "order_count", "revenue") == [
        ("as_cleaned", 2, 12.0),
        ("net_of_returns", 2, 11.5),
        ("without_anonymous", 1, 2.0),
        ("without_repeats", 2, 11.0),
    ]


def test_bound_parameters_prevent_sql_injection(spark):
    # This fake country name would match every row if it were interpolated into the query.
    payload = "' OR 1=1 -- :country ?"
    sales_df = create_sales_df(spark, [line(1), line(2, country=payload)])
    result_df = questions.run_sql(
        "SELECT invoice FROM {sales} WHERE country = :country",
        {"country": payload},
        sales=sales_df,
    )
    assert to_sorted_rows(result_df) == [("2",)]


def test_business_report_reads_lines_once_and_shares_scan_across_five_questions(
    spark, small_shop
):
    plan = (
        questions.build_business_report(read_sales(spark, small_shop))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    scans = [
        plan.collectLeaves().apply(index).toString()
        for index in range(plan.collectLeaves().size())
    ]
    assert sorted("quantity" in scan for scan in scans) == [False] * 4 + [True]


def test_ad_hoc_filter_matches_equivalent_saved_view(spark, awkward_shop):
    saved_views_sql = f"FROM dashboard_views JOIN ({REFERENCE_SQL['dashboard_view_kpis']}) USING (view_id) WHERE view_id BETWEEN 0 AND 15"
    for view in run_duckdb(awkward_shop, saved_views_sql).to_pylist():
        filters = [
            view[name]
            for name in ("date_from", "date_to", "countries", "is_known", "stock_code")
        ]
        counts_by_month = dict(
            to_sorted_rows(
                dashboard.dashboard_slice(spark, awkward_shop, *filters),
                "month_start",
                "line_count",
            )
        )
        assert counts_by_month.get(None, 0) == view["line_count"]


def test_dashboard_slice_uses_predicate_pushdown_and_column_pruning(
    spark, small_shop, capsys
):
    dashboard.dashboard_slice(
        spark, small_shop, date_from=date(2024, 1, 1), stock_code="A"
    ).explain("formatted")
    plan = capsys.readouterr().out
    for predicate in (
        "GreaterThan(price,0.00)",
        "GreaterThanOrEqual(invoice_ts,2024-01-01",
        "EqualTo(stock_code,A)",
    ):
        assert predicate in plan
    assert "description" not in plan


def test_finding_does_not_hold_when_contradicted_by_data(spark, data_dir):
    shop = append_input_files(
        data_dir, invoice_lines=[line(1, price="4.00"), line(2, customer=None)]
    )
    findings = {
        row.finding: row for row in business.report_findings(spark, shop).collect()
    }
    assert findings["anonymous_orders_are_dearer"][1:] == (
        pytest.approx(0.25),
        1.0,
        False,
    )
    assert findings["first_cohort_flatters_retention"].holds is None
