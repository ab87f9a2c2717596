"""Split raw lines into valid and rejected sets. No rows are dropped, and anonymous orders count as sales."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.lines import amount, is_known, is_sale, reject_reason


class CleanedLines(NamedTuple):
    """The input split into ``valid`` and ``rejected``; ``known`` is the subset of ``valid`` with a customer ID."""

    valid: DataFrame
    known: DataFrame
    rejected: DataFrame

    def named(self) -> list[tuple[str, DataFrame]]:
        """Return the three tables as (name, DataFrame) pairs."""
        return list(self._asdict().items())


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add each line's ``amount`` and its ``is_known`` flag."""
    return lines.withColumns({"amount": amount(), "is_known": is_known()})


def sales(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and price, the input to every analysis."""
    return with_derived_columns(lines.filter(is_sale()))


def known(rows: DataFrame) -> DataFrame:
    """Filter to rows with a customer ID. Anonymous buyers must never be grouped as a single customer."""
    return rows.filter(is_known())


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid sales, each with its ``reject_reason``."""
    return (
        with_derived_columns(lines)
        .withColumn("reject_reason", reject_reason())
        .filter(col("reject_reason").isNotNull())
    )


def split_lines(lines: DataFrame) -> CleanedLines:
    """Split lines into tables for sales reporting, customer analysis and data quality checks."""
    valid = sales(lines)
    return CleanedLines(valid, known(valid), get_rejected_lines(lines))
