"""Readers for valid sales lines, from the raw inputs or the loaded warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import cleaning
from tillroll.sources.catalog import MONTH_COLUMN
from tillroll.sources.files import Location
from tillroll.sources.inputs import input_path, read_input, read_lines, stream_input
from tillroll.sources.tables import Output, Table


def get_loaded_table(output: Output, name: str) -> Table:
    """Return the warehouse table of 'valid', 'known' or 'rejected' lines."""
    return output.table(f"warehouse/{name}", partition_by=[MONTH_COLUMN])


def read_sales(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read historical sales. ``data_dir`` contains the raw lines, or is the output directory of a load.

    ``since`` and ``until`` only prune the warehouse table's month partitions; they do not filter by day.
    """
    valid_table = get_loaded_table(Output(spark, data_dir), "valid")
    if (
        not valid_table.exists()
        or Location(spark, input_path(data_dir, "invoice_lines")).exists()
    ):
        return cleaning.sales(read_lines(spark, data_dir))
    sales = valid_table.read()
    if since:
        sales = sales.filter(col(MONTH_COLUMN) >= since.replace(day=1).isoformat())
    if until:
        sales = sales.filter(col(MONTH_COLUMN) <= until.isoformat())
    return sales.drop(MONTH_COLUMN)


def stream_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales in the raw order history, for bootstrapping streaming state."""
    return cleaning.sales(stream_input(spark, data_dir, "invoice_lines"))


def read_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales delivered by the feed so far, without deduplicating redelivered lines."""
    return cleaning.sales(read_input(spark, data_dir, "line_feed"))


def stream_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``read_feed_sales``."""
    return cleaning.sales(stream_input(spark, data_dir, "line_feed"))
