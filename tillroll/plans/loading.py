"""Jobs that clean the raw lines and load them into queryable tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillroll.functions.lines import is_known, is_sale, reject_reason
from tillroll.operators import cleaning, kpis
from tillroll.operators.cleaning import CleanedLines
from tillroll.session import run_concurrently
from tillroll.sources.catalog import (
    MONTH_COLUMN,
    laid_out_for_lookups,
    register_monthly_table,
    sort_for_lookups,
)
from tillroll.sources.inputs import read_lines
from tillroll.sources.sales import get_loaded_table
from tillroll.sources.schemas import LOADED_SCHEMAS
from tillroll.sources.tables import Output, Table
from tillroll.validation import require_equal, require_schema


def clean_and_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid, known-customer and rejected tables, and return every line with its validation result.

    A line is valid if quantity and price are positive. Anonymous orders stay valid, since dropping them
    would understate revenue. For rejected lines, ``reject_reason`` holds the first failed check.
    """
    cleaned = write_cleaned(read_lines(spark, data_dir), Output(spark, output_dir))
    return cleaned.valid.unionByName(cleaned.rejected, allowMissingColumns=True)


def load_sales_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """Load the SQL tables ``valid_lines``, ``known_lines`` and ``rejected_lines``; return their monthly totals.

    The tables are partitioned by month and sorted by customer as a substitute for indexes. The totals
    are computed from the loaded tables for reconciliation against the source system.

    Table names start with ``table_prefix``, such as 'shop.' for a database. Without an ``output_dir``,
    'scratch_' is appended to the prefix so that a trial run never overwrites persistent tables.
    """
    lines = read_lines(spark, data_dir)
    prefix = table_prefix if output_dir else f"{table_prefix}scratch_"
    loaded = publish_sql_tables(
        cleaning.split_lines(lines),
        Output(spark, output_dir),
        compute_control_totals(lines),
        prefix,
    )
    group_cols = ["table_name", MONTH_COLUMN]
    order_dfs = [
        kpis.preaggregate_orders(df.withColumn("table_name", lit(name)), group_cols)
        for name, df in loaded.named()
    ]
    totals_df = (
        reduce(DataFrame.unionByName, order_dfs)
        .groupBy(*group_cols)
        .agg(*kpis.kpi_aggregates())
    )
    return totals_df.select(
        *group_cols,
        "line_count",
        col("order_count").alias("invoice_count"),
        "customer_count",
        col("revenue").cast("double").alias("amount"),
    )


def compute_control_totals(lines: DataFrame) -> dict[str, int]:
    """Compute each table's expected row count in one pass; raise unless valid plus rejected equals the input count."""
    valid_cond = is_sale()
    known_cond = is_sale() & is_known()
    rejected_cond = reject_reason().isNotNull()
    raw_count, *counts = lines.agg(
        count("*"), *map(count_if, (valid_cond, known_cond, rejected_cond))
    ).first()
    expected_counts = dict(zip(CleanedLines._fields, counts, strict=True))
    require_equal(
        "valid plus rejected lines",
        expected_counts["valid"] + expected_counts["rejected"],
        raw_count,
    )
    return expected_counts


def write_cleaned(lines: DataFrame, output: Output) -> CleanedLines:
    """Overwrite the three cleaned tables.

    A table is published only if the control totals reconcile and it has the expected row count.
    """
    expected_counts = compute_control_totals(lines)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        def validate_row_count(written_df: DataFrame) -> None:
            require_equal(
                f"rows of the {name} table", written_df.count(), expected_counts[name]
            )

        return get_cleaned_table(output, name).replace(df, check=validate_row_count)

    write_tasks = [
        partial(write_table, name, df)
        for name, df in cleaning.split_lines(lines).named()
    ]
    return CleanedLines(*run_concurrently(output.spark, write_tasks))


def publish_sql_tables(
    cleaned: CleanedLines,
    output: Output,
    expected_counts: Mapping[str, int],
    prefix: str = "",
) -> CleanedLines:
    """Overwrite the three SQL tables, validating each one's schema and row count before publishing it."""

    def load_table(name: str, df: DataFrame) -> DataFrame:
        def validate_table(written_df: DataFrame) -> None:
            require_schema(f"the {name} table", written_df.schema, LOADED_SCHEMAS[name])
            require_equal(
                f"rows of the {name} table", written_df.count(), expected_counts[name]
            )

        table = get_loaded_table(output, name)
        written_df = table.replace(df, check=validate_table)
        (table_dir,) = table.folders()
        register_monthly_table(
            output.spark, f"{prefix}{name}_lines", LOADED_SCHEMAS[name], table_dir
        )
        return written_df

    load_tasks = [
        partial(load_table, name, laid_out_for_lookups(getattr(cleaned, name)))
        for name in ("valid", "rejected")
    ]
    valid_df, rejected_df = run_concurrently(output.spark, load_tasks)
    # The valid table is already partitioned by month, so its known-customer subset needs no extra shuffle.
    return CleanedLines(
        valid_df,
        load_table("known", sort_for_lookups(cleaning.known(valid_df))),
        rejected_df,
    )


def get_cleaned_table(output: Output, name: str) -> Table:
    """Return the cleaned table for the 'valid', 'known' or 'rejected' lines."""
    return output.table(f"processed/{name}")
