"""Invoice revisions. Each revision replaces a whole invoice, and the latest takes precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    size,
    struct,
)

from tillroll.functions.arithmetic import sum_if
from tillroll.functions.dates import month_start
from tillroll.operators import cleaning
from tillroll.operators.ordering import top_per_group
from tillroll.sources.schemas import LINE_COLUMNS

MART_KEY = ("month_start", "country")


def precedence() -> Column:
    """Return the sort key for an invoice's revisions: timestamp, with revision ID as the tie-breaker."""
    return struct("revised_ts", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each invoice."""
    return top_per_group(revisions, "age", [precedence().desc()], ["invoice"], 1).drop(
        "age"
    )


def filter_newer_revisions(
    latest_revisions: DataFrame, applied_revisions: DataFrame
) -> DataFrame:
    """Return the ``latest_revisions`` that are newer than every revision already applied to their invoice."""
    last_applied = applied_revisions.groupBy("invoice").agg(
        F.max(precedence()).alias("applied")
    )
    is_newer = col("applied").isNull() | (precedence() > col("applied"))
    return (
        latest_revisions.join(last_applied, "invoice", "left")
        .filter(is_newer)
        .select(*latest_revisions.columns)
    )


def get_restated_lines(latest_revisions: DataFrame) -> DataFrame:
    """Explode revisions into replacement lines with their ``revision_id``, skipping voided invoices."""
    lines = latest_revisions.filter(~col("voided")).withColumn(
        "line", explode("new_lines")
    )
    return lines.select("*", "line.*").select(*LINE_COLUMNS, "revision_id")


def summarise_revisions(revisions: DataFrame) -> DataFrame:
    """Replace each revision's lines with their ``sale_count`` and ``revenue``, both 0 if voided."""
    sale_lines = F.filter(
        "new_lines",
        lambda line: ~col("voided") & (line["quantity"] > 0) & (line["price"] > 0),
    )
    zero = lit(0).cast("decimal(38,2)")
    revenue = aggregate(
        sale_lines, zero, lambda acc, line: acc + line["quantity"] * line["price"]
    )
    return revisions.withColumns(
        {
            "sale_count": greatest(size(sale_lines), lit(0)).cast("bigint"),
            "revenue": coalesce(revenue, zero),
        }
    ).drop("new_lines")


def compute_current_state(summaries: DataFrame) -> DataFrame:
    """Return each invoice's latest revision and revision count.

    Expects deduplicated ``summarise_revisions`` output. Also supports streaming DataFrames.
    """
    header_cols = ["revision_id", "revised_ts", "voided", "customer_id"]
    metric_cols = ["sale_count", "revenue"]
    latest_revision = max_by(struct(*header_cols, *metric_cols), precedence())
    return summaries.groupBy("invoice").agg(
        *[latest_revision[name].alias(name) for name in header_cols],
        count("*").alias("revision_count"),
        *[latest_revision[name].alias(name) for name in metric_cols],
    )


def invoice_cells(lines: DataFrame) -> DataFrame:
    """Return each invoice's contribution to the mart: ``revenue`` and one order per month and country with sales."""
    return (
        cleaning.sales(lines)
        .groupBy("invoice", month_start().alias("month_start"), "country")
        .agg(F.sum("amount").alias("revenue"), lit(1).alias("orders"))
    )


def country_mart(contributions: DataFrame) -> DataFrame:
    """Aggregate ``invoice_cells`` output into revenue and distinct order counts per month and country."""
    mart = contributions.groupBy(*MART_KEY).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")
    )
    return mart.filter(col("orders") > 0)


def apply_revisions_to_mart(
    mart: DataFrame, contributions: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Incrementally apply revisions to the ``country_mart`` built from ``contributions``.

    Revisions replace whole invoices, so even the distinct order counts can be updated by retracting
    the old contributions and adding the new ones. Only the revised invoices are re-aggregated.
    """
    retracted = contributions.join(latest_revisions, "invoice", "left_semi")
    deltas = invoice_cells(get_restated_lines(latest_revisions)).unionByName(
        retracted.withColumns({"revenue": -col("revenue"), "orders": -col("orders")})
    )
    return country_mart(mart.unionByName(deltas.drop("invoice")))


def diff_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the rows that differ between two marts, using 0 where a key is missing from one side."""
    combined = old_mart.withColumn("side", lit("old")).unionByName(
        new_mart.withColumn("side", lit("new"))
    )
    agg_exprs = [
        sum_if(col("side") == side, measure).alias(f"{side}_{measure}")
        for measure in ("revenue", "orders")
        for side in ("old", "new")
    ]
    has_changed = (col("old_revenue") != col("new_revenue")) | (
        col("old_orders") != col("new_orders")
    )
    return combined.groupBy(*MART_KEY).agg(*agg_exprs).filter(has_changed)
