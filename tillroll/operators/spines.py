"""Spines that ensure a report has a row for every expected key, even keys with no data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting constants and scalar subqueries."""
    return spark.sql("SELECT 1").select()


def reindex_by_key(
    report: DataFrame, key_col: str, values: Iterable[int | str]
) -> DataFrame:
    """Reindex the report to exactly the given ``values`` of ``key_col``; missing keys get nulls in other columns."""
    spine = single_row_df(report.sparkSession).select(
        explode(lit(list(values))).alias(key_col)
    )
    return spine.join(report, key_col, "left")
