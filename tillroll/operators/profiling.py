"""Data profiling for raw invoice lines: column statistics, duplicates, outliers and conflicting values."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillroll.functions.arithmetic import coalesce_to_zero, safe_divide, total, sum_if
from tillroll.functions.dates import to_date, month_start
from tillroll.functions.labels import format_for_display
from tillroll.functions.lines import amount, is_known, is_return, is_sale
from tillroll.functions.sketches import QUANTILE_ACCURACY, distinct_sketch
from tillroll.operators.grouping import estimate_partition_count, deduplicate_with_count
from tillroll.operators.lookups import lookup_join, prefilter_by_key
from tillroll.operators.ordering import exact_quantiles
from tillroll.operators.spines import reindex_by_key
from tillroll.sources.scratch import materialise

SIGNED_COLUMNS = ("quantity", "price")
QUANTILES = {
    "min_value": 0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p99": 0.99,
    "max_value": 1,
}
IQR_MULTIPLIER = Decimal("1.5")


def compute_column_profile(
    lines: DataFrame, signed_cols: Sequence[str] = SIGNED_COLUMNS
) -> DataFrame:
    """Profile each column's nulls, exact distinct count and range, plus negative and zero counts for ``signed_cols``.

    Each column is scanned separately, which adds up to one read of the table. Every output row also
    includes the table's number of duplicate rows, excluding first occurrences.
    """
    profiles = [
        _profile_column(lines, field, field.name in signed_cols)
        for field in lines.schema
    ]
    duplicate_count = _find_duplicates(lines).agg(total(col("copy_count") - 1)).scalar()
    return reduce(DataFrame.unionByName, profiles).withColumn(
        "duplicate_rows", duplicate_count
    )


def compute_approx_profile(
    lines: DataFrame, signed_cols: Sequence[str] = SIGNED_COLUMNS
) -> DataFrame:
    """Compute an approximate profile of each column in a single pass that shuffles only sketches."""

    def build_column_stats(col_name: str) -> Column:
        median = percentile_approx(col(col_name).cast("double"), 0.5, QUANTILE_ACCURACY)
        return struct(
            lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col_name)).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(col_name)).alias("distinct_estimate"),
            (median if col_name in signed_cols else lit(None).cast("double")).alias(
                "median_estimate"
            ),
        )

    return lines.agg(
        array(*map(build_column_stats, lines.columns)).alias("columns")
    ).select(inline("columns"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return each duplicated line with the revenue added by its extra copies."""
    surplus_revenue = when(is_sale(), (col("copy_count") - 1) * amount()).otherwise(0)
    return _find_duplicates(lines).withColumn("surplus_revenue", surplus_revenue)


def compare_cleaning_policies(lines: DataFrame) -> DataFrame:
    """Compare KPIs under the default cleaning policy and three alternatives."""
    is_known_sale = is_sale() & is_known()
    invoice_totals = lines.groupBy("invoice").agg(
        count_if(is_sale()).alias("sold"),
        count_if(is_known_sale).alias("known_sold"),
        sum_if(is_sale(), amount()).alias("revenue"),
        sum_if(is_known_sale, amount()).alias("known_revenue"),
        sum_if(is_return(), amount()).alias("returned"),
    )
    duplicate_count = col("copy_count") - 1
    duplicate_totals = _find_duplicates(lines.filter(is_sale())).select(
        duplicate_count.alias("copies"), (duplicate_count * amount()).alias("copied")
    )
    partial_totals = invoice_totals.drop("invoice").unionByName(
        duplicate_totals, allowMissingColumns=True
    )
    derived_cols = {
        "once_sold": col("sold") - col("copies"),
        "once_revenue": col("revenue") - col("copied"),
        "net_revenue": col("revenue") + col("returned"),
    }
    totals = partial_totals.agg(
        *[total(name).alias(name) for name in partial_totals.columns],
        count_if(col("sold") > 0).alias("orders"),
        count_if(col("known_sold") > 0).alias("known_orders"),
    )

    def build_policy_kpis(
        policy: str, line_count_col: str, order_count_col: str, revenue_col: str
    ) -> Column:
        return struct(
            lit(policy).alias("policy"),
            col(line_count_col).alias("line_count"),
            col(order_count_col).alias("order_count"),
            col(revenue_col).alias("revenue"),
            safe_divide(revenue_col, order_count_col).alias("avg_order_value"),
            safe_divide(revenue_col, "revenue").alias("revenue_ratio"),
        )

    policies = array(
        build_policy_kpis("as_cleaned", "sold", "orders", "revenue"),
        build_policy_kpis(
            "without_anonymous", "known_sold", "known_orders", "known_revenue"
        ),
        build_policy_kpis("without_repeats", "once_sold", "orders", "once_revenue"),
        build_policy_kpis("net_of_returns", "sold", "orders", "net_revenue"),
    )
    return totals.withColumns(derived_cols).select(inline(policies))


def compute_monthly_quality(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rejected lines by reason, missing values, uncatalogued lines and duplicates per month."""
    has_valid_quantity = coalesce(col("quantity") > 0, lit(False))
    has_valid_price = coalesce(col("price") > 0, lit(False))
    quality_checks = {
        "line_count": lit(True),
        "bad_quantity_count": ~has_valid_quantity,
        "bad_price_count": has_valid_quantity & ~has_valid_price,
        "valid_count": is_sale(),
        "anonymous_count": col("customer_id").isNull(),
        "no_country_count": col("country").isNull(),
        "no_description_count": coalesce(trim("description"), lit("")) == "",
    }
    month = month_start().alias("month_start")
    product_counts = lines.groupBy(month, "stock_code").agg(
        *[count_if(condition).alias(name) for name, condition in quality_checks.items()]
    )
    duplicate_counts = _find_duplicates(lines).select(
        month, (col("copy_count") - 1).alias("duplicate_count")
    )
    catalog_codes = catalog.select(
        "stock_code", lit(True).alias("is_listed")
    ).distinct()
    return (
        product_counts.join(catalog_codes, "stock_code", "left")
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *[F.sum(name).alias(name) for name in quality_checks],
            sum_if(col("is_listed").isNull(), "line_count").alias("uncatalogued_count"),
            total("duplicate_count").alias("duplicate_count"),
        )
    )


def summarise_numeric_columns(lines: DataFrame) -> DataFrame:
    """Compute mean, standard deviation, exact quantiles and Tukey outlier count for quantity, price and amount."""
    measures = ["quantity", "price", "amount"]
    histogram = materialise(
        lines.groupBy("quantity", "price")
        .count()
        .withColumn("amount", amount())
        .unpivot("count", measures, "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(F.sum("count").alias("occurrences"))
    )
    quantiles = exact_quantiles(histogram, QUANTILES, by=["measure"])

    value = col("value")
    weight = col("occurrences")
    count = F.sum("occurrences")
    iqr_margin = (col("p75") - col("p25")) * lit(IQR_MULTIPLIER)
    # Centre on the median to keep the variance numerically stable when values are large and close together.
    deviation = (value - col("p50")).cast("double")
    sum_of_squares = (
        F.sum(weight * deviation * deviation)
        - F.pow(F.sum(weight * deviation), 2) / count
    )
    summary = (
        histogram.join(broadcast(quantiles), "measure")
        .groupBy("measure")
        .agg(
            count.alias("value_count"),
            safe_divide(F.sum(value * weight), count).alias("mean_value"),
            sqrt(safe_divide(sum_of_squares, count - 1)).alias("std_dev"),
            *[F.max(name).cast("double").alias(name) for name in QUANTILES],
            sum_if(
                ~value.between(col("p25") - iqr_margin, col("p75") + iqr_margin), weight
            ).alias("outlier_count"),
        )
    )
    return reindex_by_key(summary, "measure", measures).withColumns(
        coalesce_to_zero("value_count", "outlier_count")
    )


def find_conflicting_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices with more than one customer, country or date. Null counts as a distinct value."""
    variants = materialise(
        lines.groupBy("invoice", "customer_id", "country", to_date().alias("day")).agg(
            F.count("*").alias("line_count"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )
    conflicting_invoices = materialise(
        variants.groupBy("invoice").count().filter(col("count") > 1)
    )
    distinct_count_cols = {
        "customer_values": "customer_id",
        "country_values": "country",
        "date_values": "day",
    }
    return (
        lookup_join(variants, conflicting_invoices, "invoice", "left_semi")
        .groupBy("invoice")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                count_distinct(struct(column)).alias(name)
                for name, column in distinct_count_cols.items()
            ],
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _find_duplicates(lines: DataFrame) -> DataFrame:
    """Return duplicated rows. Hashes are counted first, so only rows with a repeated hash are compared in full."""
    spark = lines.sparkSession
    hashed_lines = lines.withColumn("_hash", xxhash64(*lines.columns))
    hash_counts = deduplicate_with_count(
        hashed_lines.select("_hash"), estimate_partition_count(spark, lines.count())
    )
    duplicate_hashes = materialise(hash_counts.filter("copy_count > 1"))
    candidates = materialise(
        prefilter_by_key(hashed_lines, duplicate_hashes, "_hash")[0].select(
            lines.columns
        )
    )
    return deduplicate_with_count(
        candidates, estimate_partition_count(spark, candidates.count())
    ).filter("copy_count > 1")


def _profile_column(lines: DataFrame, field: StructField, is_signed: bool) -> DataFrame:
    value = col("value")
    null_bigint = lit(None).cast("bigint")
    return (
        lines.groupBy(col(field.name).alias("value"))
        .count()
        .agg(
            lit(field.name).alias("column_name"),
            total("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            F.count(value).alias("distinct_count"),
            format_for_display(F.min(value), field.dataType).alias("min_value"),
            format_for_display(F.max(value), field.dataType).alias("max_value"),
            (sum_if(value < 0, "count") if is_signed else null_bigint).alias(
                "negative_count"
            ),
            (sum_if(value == 0, "count") if is_signed else null_bigint).alias(
                "zero_count"
            ),
        )
    )
