"""Test that exact duplicate and distinct counts keep the number of rows per task bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.jobs import measure_max_task_shuffle_bytes, count_shuffled_rows
from tillroll.operators import cleaning, grouping, marts, profiling


def create_lines_with_duplicates(spark, invoice_count: int):
    """Create one line per invoice, plus two duplicates of each of the first ten. Every second invoice is anonymous."""
    ids_df = spark.range(invoice_count, numPartitions=2).union(
        spark.range(20, numPartitions=1).selectExpr("id % 10")
    )
    return ids_df.selectExpr(
        "md5(string(id)) AS invoice",
        "'A' AS stock_code",
        "string(NULL) AS description",
        "2 AS quantity",
        "TIMESTAMP_NTZ '2024-01-15' AS invoice_ts",
        "1.50 AS price",
        "if(id % 2 = 0, id, NULL) AS customer_id",
        "'Norland' AS country",
    )


def test_deduplicate_with_count_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    lines_df = create_lines_with_duplicates(spark, 10_000)
    deduplicated_df = grouping.deduplicate_with_count(
        lines_df, grouping.estimate_partition_count(spark, lines_df.count())
    )
    assert_same_rows(
        deduplicated_df,
        lines_df.groupBy(*lines_df.columns).agg(F.count("*").alias("copy_count")),
    )
    assert max(
        to_sorted_rows(deduplicated_df.groupBy(spark_partition_id()).count(), "count")
    ) < (600,)


def test_monthly_quality_shuffles_full_rows_only_for_duplicate_candidates(spark):
    lines_df = create_lines_with_duplicates(spark, 10_000)
    monthly_df = profiling.compute_monthly_quality(
        lines_df, lines_df.select("stock_code").limit(1)
    )
    assert count_shuffled_rows(monthly_df) < 200
    assert to_sorted_rows(
        monthly_df, "line_count", "anonymous_count", "duplicate_count"
    ) == [(10_020, 5010, 20)]


def test_policy_comparison_aggregates_by_invoice_before_shuffle(spark):
    lines_df = create_lines_with_duplicates(spark, 10_000).withColumns(
        {"stock_code": col("invoice"), "invoice": lit("1")}
    )
    policies_df = profiling.compare_cleaning_policies(lines_df)
    assert count_shuffled_rows(policies_df) < 200
    assert to_sorted_rows(
        policies_df.filter("policy = 'without_repeats'"), "line_count", "revenue"
    ) == [(10_000, 30_000)]


def test_kpi_mart_task_size_stays_bounded_as_orders_grow(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 8000)
    order_count = 2000 * spark.sparkContext.defaultParallelism
    small_df, large_df = (
        marts.build_kpi_mart(cleaning.sales(create_lines_with_duplicates(spark, count)))
        for count in (order_count, 4 * order_count)
    )
    assert measure_max_task_shuffle_bytes(
        large_df
    ) < 2 * measure_max_task_shuffle_bytes(small_df)
    totals = to_sorted_rows(
        large_df.filter("grain = 'total'"),
        "line_count",
        "order_count",
        "customer_count",
    )
    assert totals == [(4 * order_count + 20, 4 * order_count, 2 * order_count)]
