"""Column expressions for labelling, normalising and formatting values."""

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

UNKNOWN = "Unknown"


def first_match(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching ``(label, condition)``, or ``default``. Null conditions count as false."""
    (label, condition), *remaining_cases = cases
    case_expr = reduce(
        lambda acc, case: acc.when(case[1], case[0]),
        remaining_cases,
        when(condition, label),
    )
    return case_expr.otherwise(default)


def coalesce_to_unknown(col_name: str) -> Column:
    """Replace nulls with 'Unknown', preserving the column name."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def classify_buyer(is_known: Column) -> Column:
    """Label a buyer as 'known' or 'anonymous'."""
    return when(is_known, "known").otherwise("anonymous")


def normalize_code(col: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters only, so locale-specific casing cannot make distinct codes collide."""
    return translate(trim(col), string.ascii_lowercase, string.ascii_uppercase)


def normalize_name(col: Column | str) -> Column:
    """Apply ``normalize_code`` and collapse repeated spaces, returning null if the result is empty."""
    return nullif(regexp_replace(normalize_code(col), " {2,}", " "), lit(""))


def format_for_display(col: Column, data_type: DataType) -> Column:
    """Cast a column to string for reporting, dropping fractional seconds from ``timestamp_ntz`` values."""
    text = col.cast("string")
    return (
        substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )
