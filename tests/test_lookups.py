"""Test that lookup joins match plain joins both below and above the broadcast threshold."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.support.jobs import REFERENCE_SQL, measure_max_task_shuffle_bytes
from tillroll.jobs import JOBS
from tillroll.operators import cleaning, lookups, rfm

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END")
    return spark.range(3000, numPartitions=30).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(0, 200, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "PARTS", 100)


def test_small_lookup_table_is_broadcast(rows, table, capsys):
    lookups.lookup_join(rows, table, "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, too_large_to_broadcast, how):
    assert_same_rows(
        lookups.lookup_join(rows, table, "key", how), rows.join(table, "key", how)
    )


def test_salting_distributes_hot_and_null_keys(rows, table, too_large_to_broadcast):
    partition_sizes_df = (
        lookups.lookup_join(rows, table, "key", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(to_sorted_rows(partition_sizes_df, "count")) < (1000,)


@pytest.mark.parametrize(
    "name",
    [
        *("segment_product_affinity", "stream_segment_sales", "winback_list"),
    ],
)
def test_jobs_match_reference_sql_without_broadcast(
    spark, awkward_shop, too_large_to_broadcast, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_shop), awkward_shop, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("analysis", [rfm.product_affinity, rfm.winback_targets])
def test_task_size_stays_bounded_under_customer_skew(
    spark, too_large_to_broadcast, analysis
):
    def measure_largest_task(customer_id_expr: str) -> int:
        columns = (
            "string(id) AS invoice",
            "md5(string(id)) AS stock_code",
            "1 AS quantity",
            "1.00 AS price",
        )
        lines_df = spark.range(20_000, numPartitions=12).selectExpr(
            *columns,
            f"{customer_id_expr} AS customer_id",
            "TIMESTAMP_NTZ '2024-01-15' AS invoice_ts",
            "'X' AS country",
        )
        return measure_max_task_shuffle_bytes(analysis(cleaning.sales(lines_df)))

    assert measure_largest_task(
        "if(id % 10 > 0, 0, id % 499)"
    ) < 3 * measure_largest_task("id % 499")
