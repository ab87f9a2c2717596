"""Jobs that build the data marts and KPIs for a sales dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.operators import marts
from tillroll.sources.inputs import read_input
from tillroll.sources.sales import read_sales
from tillroll.sources.tables import Output

LAST_FULL_YEAR = date(2024, 12, 1), date(2025, 11, 30)


def dashboard_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the KPI mart with a rollup by month, country and buyer type.

    ``grain`` identifies each row's grouping dimensions. Order and customer counts are recomputed at every
    grain because distinct counts are not additive.
    """
    mart = marts.build_kpi_mart(read_sales(spark, data_dir))
    return (
        Output(spark, output_dir)
        .table("dashboard_mart")
        .replace(mart)
        .withColumns(cast_to_doubles("revenue"))
    )


def dashboard_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each saved dashboard view.

    Returns one row per view. A null filter or an empty country list matches all rows, and views with no
    matching sales are zero-filled.
    """
    views = read_input(spark, data_dir, "dashboard_views")
    return marts.compute_view_kpis(read_sales(spark, data_dir), views).withColumns(
        cast_to_doubles("revenue")
    )


def dashboard_slice(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = LAST_FULL_YEAR[0],
    date_to: date | None = LAST_FULL_YEAR[1],
    countries: Sequence[str] = (),
    known_buyers: bool | None = None,
    stock_code: str | None = None,
) -> DataFrame:
    """Compute monthly and total KPIs for an ad-hoc dashboard filter, defaulting to the last full year."""
    dashboard_filter = marts.DashboardFilter(
        date_from, date_to, countries, known_buyers, stock_code
    )
    sales = dashboard_filter.apply(read_sales(spark, data_dir, date_from, date_to))
    return marts.compute_monthly_kpis(sales).withColumns(cast_to_doubles("revenue"))


def distinct_sketch_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them into distinct order and customer counts without rescanning sales.

    Returns one row per month, year and country, plus a grand total. Revenue is exact; the counts are
    approximate, typically within 1%.
    """
    daily_sketches = (
        Output(spark, output_dir)
        .table("daily_sketches")
        .replace(marts.daily_sketches(read_sales(spark, data_dir)))
    )
    return marts.roll_up_sketches(daily_sketches).withColumns(
        cast_to_doubles("revenue")
    )
