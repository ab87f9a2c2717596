"""Partitioning, sorting and catalog registration for line tables."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.dates import month_start
from tillroll.sources.files import Location
from tillroll.validation import require_equal

MONTH_COLUMN = "month_start"

# Replacing a catalog entry is not atomic, and jobs may share a session.
_REGISTRATION_LOCK = threading.Lock()


def laid_out_for_lookups(lines: DataFrame) -> DataFrame:
    """Rebalance lines by month and sort them for data skipping, in place of database indexes.

    A month filter prunes the scan to one partition, and a customer filter skips Parquet pages by their
    min/max ids. Rebalancing splits a large month across tasks according to its size.
    """
    return sort_for_lookups(
        lines.withColumn(MONTH_COLUMN, month_start()).hint("rebalance", MONTH_COLUMN)
    )


def sort_for_lookups(lines: DataFrame) -> DataFrame:
    """Sort each partition by month and customer, for lines already in the ``laid_out_for_lookups`` layout."""
    return lines.sortWithinPartitions(MONTH_COLUMN, "customer_id")


def register_monthly_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register a month-partitioned Parquet directory as the external table ``name``.

    Only an external table is ever replaced, because dropping a managed table would also delete its data.
    """
    create_sql = f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet PARTITIONED BY ({MONTH_COLUMN}) LOCATION :uri"
    with _REGISTRATION_LOCK:
        if spark.catalog.tableExists(name):
            require_equal(
                f"kind of the existing table {name}",
                spark.catalog.getTable(name).tableType,
                "EXTERNAL",
            )
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        spark.sql(create_sql, args={"name": name, "uri": Location(spark, path).uri()})
        spark.catalog.recoverPartitions(name)
