"""Expressions for sums, ratios and comparisons that preserve precision and handle empty groups."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def as_column(value: Column | str | int | float) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else lit(value)


def cast_to_doubles(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts exact sums to doubles for reporting."""
    return {col_name: F.col(col_name).cast("double") for col_name in col_names}


def coalesce_to_zero(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces null counts or sums with 0."""
    return {col_name: coalesce(col_name, lit(0)) for col_name in col_names}


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 if the group is empty or all null."""
    return coalesce(F.sum(col), lit(0))


def sum_if(condition: Column, col: Column | str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return total(when(condition, as_column(col)))


def safe_divide(
    numerator: Column | str | int, denominator: Column | str | int
) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(dividend: Column | str | int, divisor: Column | str | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", as_column(dividend), as_column(divisor))


def exact_product(left: Column | str | int, right: Column | str | int) -> Column:
    """Multiply two counts as decimals to avoid bigint overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def share_of_total(col_name: str) -> Column:
    """Return each row's share of the column total.

    The window is unpartitioned, so use this only on aggregated reports with a fixed number of
    rows, such as one per segment or per hour of the week.
    """
    return safe_divide(col_name, F.sum(col_name).over(Window.partitionBy()))


def tile(row_index: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a zero-based row index. Tile sizes differ by at most one, with larger tiles first."""
    base_size = integer_divide(row_count, num_tiles)
    remainder = row_count % num_tiles
    in_larger_tile = row_index < remainder * (base_size + 1)
    index = when(in_larger_tile, integer_divide(row_index, base_size + 1)).otherwise(
        integer_divide(row_index - remainder, base_size)
    )
    return (index + 1).cast("int")
