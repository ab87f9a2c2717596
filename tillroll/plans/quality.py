"""Profiling and data quality jobs that run on the raw lines before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.operators import products, profiling
from tillroll.sources.inputs import check_input_schema, read_input, read_lines
from tillroll.sources.tables import Output


def profile_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw lines against the declared schema and write an exact profile of every column.

    Returns one row per column with null and distinct counts, min and max, negative and zero counts for quantity
    and price, and the number of duplicate rows. Cleaning rules should be based on this profile.
    """
    check_input_schema(spark, data_dir, "invoice_lines")
    return (
        Output(spark, output_dir)
        .table("raw_profile")
        .replace(profiling.compute_column_profile(read_lines(spark, data_dir)))
    )


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in one pass, with approximate distinct counts and medians.

    Row and null counts are exact. Distinct counts are typically within 1%, and medians within 0.05% by
    rank.
    """
    return profiling.compute_approx_profile(read_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicate lines, with the revenue that the extra copies add.

    Cleaning does not deduplicate, since a product can legitimately be scanned twice. This report shows the
    revenue impact of that choice.
    """
    return profiling.repeated_lines(read_lines(spark, data_dir)).withColumns(
        cast_to_doubles("surplus_revenue")
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping anonymous orders, deduplicating or netting returns would affect the headline metrics.

    Returns one row per policy, with the ratio of its revenue to the revenue under the default cleaning rules.
    """
    return profiling.compare_cleaning_policies(read_lines(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines, missing values, uncatalogued stock codes and duplicates per month.

    An upstream failure appears as a spike in one month. Each line counts as exactly one of valid, bad
    quantity or bad price, with quantity checked before price. The other counts overlap with these.
    """
    return profiling.compute_monthly_quality(
        read_lines(spark, data_dir), read_input(spark, data_dir, "stock_catalog")
    )


def numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw quantity, price and line amount with exact quantiles and outlier counts.

    Returns one row per measure. An outlier is more than 1.5 times the interquartile range (IQR) below the
    first quartile or above the third.
    """
    return profiling.summarise_numeric_columns(read_lines(spark, data_dir))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with conflicting customers, countries or dates, which are counted in multiple groups.

    Returns one row per conflicting invoice with its distinct value counts. Null counts as a distinct value.
    """
    return profiling.find_conflicting_invoices(read_lines(spark, data_dir))


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one display name per product from its inconsistent codes and descriptions.

    Codes and names are trimmed and upper-cased first. The most frequent name is selected, with ties broken
    by most recent use.
    """
    return products.resolve_display_names(read_lines(spark, data_dir))
