"""Distributed ranks, running totals and quantiles must match their single-task equivalents."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ntile, spark_partition_id, when

from tests.support.compare import assert_same_rows, to_sorted_rows
from tillroll.functions.arithmetic import tile
from tillroll.operators import ordering

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half of its rows in the null group and many tied values."""
    return spark.range(3000).select(
        "id",
        when(col("id") % 2 == 0, col("id") % 40).alias("group"),
        (F.hash("id") % 7).alias("value"),
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_aggregates_match_window_functions(lopsided, by):
    order_by = [desc("value"), "id"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = [
        agg.over(window)
        for window in (preceding_window, group_window)
        for agg in (F.sum("value"), F.max("id"))
    ]
    actual_df = ordering.with_running_aggregates(
        lopsided, order_by, by, added=(F.sum, "value"), highest=(F.max, "id")
    )
    assert_same_rows(actual_df, lopsided.select("*", *aggregates))


def test_skewed_group_is_ranked_across_multiple_partitions(lopsided):
    ranked_df = ordering.with_rank(lopsided, "rank", ["value", "id"], ["group"])
    hot_key_rows = [
        row
        for row in ranked_df.withColumn("task", spark_partition_id()).collect()
        if row.group is None
    ]
    assert sorted(row.rank for row in hot_key_rows) == list(range(1, 1501))
    assert len({row.task for row in hot_key_rows}) > 2


@pytest.mark.parametrize("count", [3, 1200])
def test_top_per_group_matches_row_number_for_small_and_large_limits(lopsided, count):
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("value", "id"))
    expected_df = lopsided.withColumn("place", row_number).filter(col("place") <= count)
    assert_same_rows(
        ordering.top_per_group(lopsided, "place", ["value", "id"], ["group"], count),
        expected_df,
    )


@pytest.mark.parametrize("row_count", [1, 4, 5, 7, 23])
def test_tile_matches_ntile(spark, row_count):
    df = spark.range(row_count)
    expected_df = df.select("id", ntile(5).over(Window.orderBy("id")))
    assert_same_rows(df.select("id", tile(col("id"), lit(row_count), 5)), expected_df)


@pytest.mark.parametrize(
    "counts",
    [{5: 1}, {1: 1, 2: 1}, {-3: 2, 0: 97, 8: 1, 900: 3}, {n * n: 1 for n in range(50)}],
)
def test_exact_quantiles_match_numpy(spark, counts):
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.99, "most": 1}
    histogram = [(Decimal(value), count) for value, count in counts.items()]
    histogram_df = spark.createDataFrame(
        histogram, "value decimal(21,2), occurrences bigint"
    )
    (actual,) = to_sorted_rows(ordering.exact_quantiles(histogram_df, probabilities))
    expected = np.quantile(
        np.repeat(list(counts), list(counts.values())), list(probabilities.values())
    )
    assert list(map(float, actual)) == pytest.approx(expected)
