"""High-cardinality aggregation with per-task memory that is independent of table size.

By default, Spark partially aggregates each scan task's input and then coalesces shuffle partitions by
compressed size. When most rows are unique, both leave a task holding millions of groups for little benefit.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

ROWS_PER_TASK = 1_000_000

_SALT = "_salt"


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and limits each partition to about ``ROWS_PER_TASK`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def deduplicate_with_count(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct row with its ``copy_count``, treating nulls as equal.

    The first aggregation is salted by input partition, so a heavily duplicated row does not cause skew.
    """
    salted = rows.withColumn(_SALT, spark_partition_id())
    partial_counts = (
        salted.repartition(num_partitions, *salted.columns)
        .groupBy(*salted.columns)
        .agg(count("*").alias("copy_count"))
    )
    return (
        partial_counts.repartition(num_partitions, *rows.columns)
        .groupBy(*rows.columns)
        .agg(F.sum("copy_count").alias("copy_count"))
    )
