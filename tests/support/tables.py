"""Helpers for building test rows and writing them as input tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators import cleaning
from tillroll.sources.schemas import INPUT_SCHEMAS


def line(
    invoice="1",
    code="A",
    quantity=1,
    price="1.00",
    at="2024-01-15",
    customer=1,
    **overrides,
) -> dict:
    """Build an order line with valid defaults for any unspecified fields."""
    return {
        "invoice": str(invoice),
        "stock_code": code,
        "description": "MUG",
        "quantity": quantity,
        "invoice_ts": datetime.fromisoformat(str(at)),
        "price": None if price is None else Decimal(price),
        "customer_id": customer,
        "country": "Norland",
    } | overrides


def make_feed_line(line_id: int, sent: str | None = None, **fields) -> dict:
    """Build a feed line whose ``sent_ts`` is ``sent``, defaulting to the invoice timestamp."""
    row = line(**fields)
    return {
        "line_id": line_id,
        "sent_ts": datetime.fromisoformat(sent) if sent else row["invoice_ts"],
    } | row


def make_revision(
    revision_id: int, invoice, revised_ts: str, prices=("1.00",), voided=False, **fields
) -> dict:
    """Build a revision that replaces the invoice's lines with one line per price."""
    return line(invoice, **fields) | {
        "revision_id": revision_id,
        "revised_ts": datetime.fromisoformat(revised_ts),
        "voided": voided,
        "new_lines": [line(price=price) for price in prices],
    }


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table using the input schema declared for ``table_name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def append_input_files(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given input table and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so that a running stream never reads a partial file.
        pq.write_table(to_arrow_table(table_name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def create_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw order lines."""
    return spark.createDataFrame(
        to_arrow_table("invoice_lines", rows), INPUT_SCHEMAS["invoice_lines"]
    )


def create_sales_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from raw order lines, filtered to sales."""
    return cleaning.sales(create_lines_df(spark, rows))
