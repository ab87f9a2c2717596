"""Test ingestion, cleaning and loading of invoice lines. The malformed records are synthetic."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.support.jobs import REFERENCE_SQL, stopping_before, retry_until_complete
from tests.support.tables import to_arrow_table, append_input_files, line
from tillroll.operators import cleaning
from tillroll.plans import business, dashboard, loading, quality
from tillroll.validation import ValidationError

GOOD_RECORD = '1,A,"mug, ""red""",2,2024-01-05 10:00:00,1.50,7.0,Norland'

MIXED_LINES = [
    line(1),
    line(2, customer=None, at="2024-02-01"),
    line(3, quantity=-1, price="0.00"),
    line(4, quantity=None),
    line(5, price=None),
]


def make_export_records(file_name: str, first_id: int, *raw_texts: str) -> list[dict]:
    return [
        {"record_id": n, "file_name": file_name, "raw_text": text}
        for n, text in enumerate(raw_texts, first_id)
    ]


def generate_csv_fuzz_texts(count: int) -> list[str]:
    """Generate short random strings from characters and tokens that CSV readers or writers treat specially."""
    tokens = [
        *'"",,\\  \t\n\r\x00\x1a#%a\ufeff\uffff\u2028😀',
        "NULL",
        "%NULL",
        "%0A",
        "\\N",
        '""',
    ]
    rng = Random(6)
    return ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(count)]


def test_profiling_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(
        to_arrow_table("invoice_lines", [line()]).drop_columns("price"),
        tmp_path / "invoice_lines.parquet",
    )
    with pytest.raises(ValidationError, match="columns of invoice_lines"):
        quality.profile_raw_lines(spark, str(tmp_path))


def test_cleaning_keeps_anonymous_sales_and_reports_first_reject_reason(
    spark, data_dir, output
):
    shop = append_input_files(data_dir, invoice_lines=MIXED_LINES)
    for _ in range(2):
        loading.clean_and_split(spark, shop, output.path)
    valid_df, known_df, rejected_df = (
        loading.get_cleaned_table(output, name).read()
        for name in ("valid", "known", "rejected")
    )
    assert to_sorted_rows(valid_df, "invoice", "is_known") == [
        ("1", True),
        ("2", False),
    ]
    assert to_sorted_rows(known_df, "invoice") == [("1",)]
    assert dict(to_sorted_rows(rejected_df, "invoice", "reject_reason")) == {
        "3": "bad_quantity",
        "4": "missing_quantity",
        "5": "missing_price",
    }


def test_loaded_tables_are_queryable_after_interruptions_and_retries(
    spark, data_dir, output, capsys
):
    with stopping_before("warehouse") as interrupted_manifests:
        retry_until_complete(
            loading.load_sales_tables,
            spark,
            append_input_files(data_dir, invoice_lines=MIXED_LINES),
            output.path,
        )
    assert {Path(manifest).parents[1].name for manifest in interrupted_manifests} == {
        "valid",
        "known",
        "rejected",
    }
    assert [
        spark.table(f"{name}_lines").count() for name in ("valid", "known", "rejected")
    ] == [2, 1, 3]

    result_df = spark.sql(
        "SELECT invoice FROM valid_lines WHERE month_start = DATE '2024-01-01' AND customer_id = 1"
    )
    result_df.explain("formatted")
    assert "EqualTo(customer_id,1)" in capsys.readouterr().out
    assert ["month_start=2024-01-01" in file for file in result_df.inputFiles()] == [
        True
    ]
    assert to_sorted_rows(result_df) == [("1",)]


def test_cleaning_publishes_nothing_when_reconciliation_fails(
    spark, data_dir, output, monkeypatch
):
    for module in (cleaning, loading):
        monkeypatch.setattr(module, "reject_reason", lambda: lit(None).cast("string"))
    with pytest.raises(ValidationError, match="valid plus rejected"):
        loading.clean_and_split(
            spark, append_input_files(data_dir, invoice_lines=MIXED_LINES), output.path
        )
    assert not any(
        loading.get_cleaned_table(output, name).exists()
        for name in ("valid", "known", "rejected")
    )


def test_scratch_load_does_not_replace_persistent_tables(spark, data_dir, output):
    shop = append_input_files(data_dir, invoice_lines=MIXED_LINES)
    loading.load_sales_tables(spark, shop, output.path, table_prefix="shop_")
    loading.load_sales_tables(spark, shop, table_prefix="shop_")
    assert all(
        output.path in file for file in spark.table("shop_valid_lines").inputFiles()
    )
    assert spark.table("shop_scratch_valid_lines").count() == 2


def test_analyses_read_loaded_table_with_partition_pruning(
    spark, awkward_shop, output, capsys
):
    loading.load_sales_tables(spark, awkward_shop, output.path)
    assert_matches_sql(
        business.kpi_overview(spark, output.path),
        awkward_shop,
        REFERENCE_SQL["kpi_overview"],
    )
    date_range = date(2024, 2, 10), date(2024, 9, 5)
    result_df = dashboard.dashboard_slice(spark, output.path, *date_range)
    result_df.explain("formatted")
    partition_filters = next(
        row
        for row in capsys.readouterr().out.splitlines()
        if row.startswith("PartitionFilters")
    )
    assert "month_start" in partition_filters and "2024-02-01" in partition_filters
    assert not result_df.isEmpty()
    assert_same_rows(
        result_df, dashboard.dashboard_slice(spark, awkward_shop, *date_range)
    )
