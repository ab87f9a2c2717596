"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
LOCAL_TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_LINE_TYPES = {
    "invoice": TEXT,
    "stock_code": TEXT,
    "description": TEXT,
    "quantity": INT,
    "invoice_ts": LOCAL_TIMESTAMP,
    "price": PRICE,
    "customer_id": ID,
    "country": TEXT,
}
LINE_COLUMNS = tuple(_LINE_TYPES)
LINE_STRING_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
LINE_SCHEMA = _build_schema(**_LINE_TYPES)

INPUT_SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "export_rows": _build_schema(record_id=ID, file_name=TEXT, raw_text=TEXT),
    "line_feed": _build_schema(line_id=ID, sent_ts=LOCAL_TIMESTAMP, **_LINE_TYPES),
    "invoice_revisions": _build_schema(
        revision_id=ID,
        invoice=TEXT,
        revised_ts=LOCAL_TIMESTAMP,
        voided=BooleanType(),
        invoice_ts=LOCAL_TIMESTAMP,
        customer_id=ID,
        country=TEXT,
        new_lines=ArrayType(
            _build_schema(stock_code=TEXT, description=TEXT, quantity=INT, price=PRICE)
        ),
    ),
    "stock_catalog": _build_schema(
        entry_id=ID, stock_code=TEXT, title=TEXT, brand=TEXT, category=TEXT
    ),
    "dashboard_views": _build_schema(
        view_id=ID,
        date_from=DateType(),
        date_to=DateType(),
        countries=ArrayType(TEXT),
        is_known=BooleanType(),
        stock_code=TEXT,
    ),
    "segment_rules": _build_schema(
        rule_id=ID,
        segment_name=TEXT,
        r_min=INT,
        r_max=INT,
        f_min=INT,
        f_max=INT,
        m_min=INT,
        m_max=INT,
    ),
    # Tables from a normalized order database, limited to the columns in use.
    "lineitem": _build_schema(
        l_orderkey=ID,
        l_partkey=ID,
        l_quantity=DoubleType(),
        l_extendedprice=DoubleType(),
    ),
    "orders": _build_schema(o_orderkey=ID, o_custkey=ID, o_orderdate=LOCAL_TIMESTAMP),
    "part": _build_schema(p_partkey=ID, p_name=TEXT, p_brand=TEXT),
    "customer": _build_schema(c_custkey=ID, c_nationkey=INT),
    "nation": _build_schema(n_nationkey=INT, n_name=TEXT),
}

_CLEANED_LINE_TYPES = {
    **_LINE_TYPES,
    "amount": DecimalType(21, 2),
    "is_known": BooleanType(),
}
LOADED_SCHEMAS = {
    "valid": _build_schema(**_CLEANED_LINE_TYPES, month_start=DateType()),
    "known": _build_schema(**_CLEANED_LINE_TYPES, month_start=DateType()),
    "rejected": _build_schema(
        **_CLEANED_LINE_TYPES, reject_reason=TEXT, month_start=DateType()
    ),
}
