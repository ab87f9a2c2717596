"""Test the end-to-end pipeline and the CLI."""

from datetime import date
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, run_duckdb
from tests.support.jobs import REFERENCE_SQL, stopping_before
from tests.support.tables import to_arrow_table, line
from tillroll import cli
from tillroll.jobs import JOBS
from tillroll.plans import loading
from tillroll.plans.full_run import run_all_stages
from tillroll.plans.full_run_sql import HEADLINE_FIGURES
from tillroll.validation import ValidationError


def test_interrupted_run_resumes_at_incomplete_stage(spark, awkward_shop, output):
    with stopping_before("cohort_retention"), pytest.raises(InterruptedError):
        run_all_stages(spark, awkward_shop, output.path)
    assert not output.table("basket_rules").exists()
    committed_dirs = output.table("customer_segments").folders()

    summary_df = run_all_stages(spark, awkward_shop, output.path)
    assert output.table("customer_segments").folders() == committed_dirs
    assert_matches_sql(summary_df.drop("churn_auc"), awkward_shop, HEADLINE_FIGURES)
    assert 0.5 < summary_df.first().churn_auc <= 1


def test_validation_failure_stops_downstream_stages(spark, tmp_path, output):
    pq.write_table(
        to_arrow_table("invoice_lines", [line()]).drop_columns("price"),
        tmp_path / "invoice_lines.parquet",
    )
    with pytest.raises(ValidationError):
        run_all_stages(spark, str(tmp_path), output.path)
    assert not loading.get_cleaned_table(output, "valid").exists()


def test_cli_runs_job_and_saves_result(spark, small_shop, tmp_path):
    cli.main(
        ["top_products", small_shop, "--count", "3", "--save", str(tmp_path / "best")]
    )
    expected = run_duckdb(
        small_shop, f"FROM ({REFERENCE_SQL['top_products']}) WHERE product_rank <= 3"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "best")), expected)


def test_cli_parses_options_into_typed_parameters():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["churn_prediction", "in", "--cutoff", "2024-06-01"]
    ).cutoff == date(2024, 6, 1)
    assert parser.parse_args(
        ["basket_rules", "in", "--min-support", "1/50"]
    ).min_support == Fraction(1, 50)
    assert (
        parser.parse_args(["dashboard_slice", "in", "--no-known-buyers"]).known_buyers
        is False
    )
    assert all(name in parser.format_help() for name in JOBS)
