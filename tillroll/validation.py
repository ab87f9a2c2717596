"""Validation checks that fail a job before it publishes incorrect data."""

from pyspark.sql.types import StructType


class ValidationError(Exception):
    """Raised when the data, or a control total computed from it, fails validation."""


def require_equal(subject: str, actual, expected) -> None:
    """Raise ``ValidationError`` unless ``actual`` equals ``expected``."""
    if actual != expected:
        raise ValidationError(f"{subject}: found {actual}, expected {expected}")


def require_schema(subject: str, actual: StructType, expected: StructType) -> None:
    """Raise ``ValidationError`` unless column names and types match, ignoring order and nullability."""
    require_equal(
        f"columns of {subject}", _types_by_name(actual), _types_by_name(expected)
    )


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
