"""Column expressions that compute order line amounts and classify lines as sales, returns or neither."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tillroll.functions.labels import first_match


def amount() -> Column:
    """Return the exact, signed line amount."""
    return expr("quantity * price")


def is_known() -> Column:
    """Check whether the line has a customer ID."""
    return expr("customer_id IS NOT NULL")


def is_sale() -> Column:
    """Match exactly the lines whose ``reject_reason`` is null, in a form that supports Parquet predicate pushdown."""
    return expr("quantity > 0 AND price > 0")


def is_return() -> Column:
    """Check whether the line is a refunded return. Stock corrections have no price and are excluded."""
    return expr("quantity < 0 AND price > 0")


def reject_reason() -> Column:
    """Return the name of the first validation rule the line fails, or null for a valid sale."""
    return first_match(
        [
            ("missing_quantity", col("quantity").isNull()),
            ("bad_quantity", col("quantity") <= 0),
            ("missing_price", col("price").isNull()),
            ("bad_price", col("price") <= 0),
        ]
    )
