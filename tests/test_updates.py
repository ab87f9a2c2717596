"""Incremental and streaming jobs must match a full rebuild, regardless of batch boundaries or interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.support.jobs import (
    REFERENCE_SQL,
    started_ahead,
    stopping_before,
    retry_until_complete,
)
from tests.support.tables import append_input_files, make_feed_line, line, make_revision
from tillroll.jobs import JOBS
from tillroll.plans import updates
from tillroll.sources.tables import Table
from tillroll.streaming import customers, intake, pairs, runner, sales
from tillroll.validation import ValidationError

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
UPDATE_JOBS = [name for name, job in JOBS.items() if job.__module__ == updates.__name__]
INCREMENTAL_INPUTS = ("line_feed", "invoice_revisions", "export_rows")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    def run_job(name: str):
        tables = generate_edge_case_tables(seed=2)
        data_dir = tmp_path_factory.mktemp(name)
        incremental_tables = {table: tables.pop(table) for table in INCREMENTAL_INPUTS}
        append_input_files(data_dir, **tables)
        options = (
            {"period": "year"}
            if name in ("append_feed_to_sales", "upsert_customer_totals")
            else {}
        )
        for offset in range(2):
            input_dir = append_input_files(
                data_dir,
                **{
                    table: rows[offset::2] for table, rows in incremental_tables.items()
                },
            )
            result_df = retry_until_complete(
                JOBS[name], spark, input_dir, str(data_dir / "interrupted"), **options
            )
        return result_df, input_dir

    with stopping_before("/interrupted/") as interrupted_paths, started_ahead(
        request, run_job
    ) as futures:
        yield futures, interrupted_paths


@pytest.fixture(scope="module")
def runs_before_any_file(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("waiting")
    for table in INCREMENTAL_INPUTS:
        (data_dir / f"{table}.parquet").mkdir()
    input_dir = append_input_files(data_dir, invoice_lines=[line()])
    with started_ahead(
        request, lambda name: JOBS[name](spark, input_dir).count()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [*UPDATE_JOBS, *STREAMING_JOBS])
def test_job_recovers_from_interruption_before_every_publish(
    spark, interrupted_runs, name
):
    futures, interrupted_paths = interrupted_runs
    result_df, input_dir = futures[name].result()
    assert any(path.startswith(input_dir) for path in list(interrupted_paths))
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, input_dir, REFERENCE_SQL[name])
    else:
        assert_same_rows(result_df, JOBS[name](spark, input_dir))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source_directory(runs_before_any_file, name):
    assert runs_before_any_file[name].result() == (
        1 if name == "stream_churn_scores" else 0
    )


def test_late_line_is_loaded_once_into_event_month_and_invalid_line_is_quarantined(
    spark, data_dir, output
):
    late = make_feed_line(1, sent="2024-06-01", invoice=2, at="2024-01-20")
    input_dir = append_input_files(
        data_dir,
        invoice_lines=[line(1)],
        line_feed=[late, late, make_feed_line(2, price="0.00")],
    )
    for period in ("month", "week"):
        result_df = updates.append_feed_to_sales(spark, input_dir, output.path, period)
        assert to_sorted_rows(result_df) == [(date(2024, 1, 1), 2, 1, 2, 2.0)]
        assert to_sorted_rows(
            output.table("feed_quarantine").read(), "line_id", "reject_reason"
        ) == [(2, "bad_price")]


def test_stale_revision_does_not_restore_voided_invoice(spark, data_dir, output):
    void_revision = make_revision(1, 1, "2024-03-02", voided=True)
    input_dir = append_input_files(
        data_dir, invoice_lines=[line(1), line(2)], invoice_revisions=[void_revision]
    )
    updates.merge_invoice_revisions(spark, input_dir, output.path)
    append_input_files(data_dir, invoice_revisions=[make_revision(2, 1, "2024-03-01")])
    assert to_sorted_rows(
        updates.merge_invoice_revisions(spark, input_dir, output.path), "invoice"
    ) == [("2",)]


def test_mart_refresh_rewrites_only_changed_partitions_and_rerun_is_noop(
    spark, data_dir, output
):
    revision = make_revision(1, 1, "2024-05-01", prices=["4.00"], at="2024-03-01")
    input_dir = append_input_files(
        data_dir,
        invoice_lines=[line(1), line(2, at="2024-02-01")],
        invoice_revisions=[revision],
    )
    for _ in range(2):
        updates.refresh_mart_after_revisions(spark, input_dir, output.path)
    mart = output.table("country_mart")
    assert dict(to_sorted_rows(mart.read(), "month_start", "revenue")) == {
        date(2024, 2, 1): 1,
        date(2024, 3, 1): 4,
    }
    unchanged_dir, rewritten_dir = mart.folders()
    assert unchanged_dir.endswith("/commit=1/month_start=2024-02-01")
    assert to_sorted_rows(spark.read.parquet(rewritten_dir), "month_start") == [
        (date(2024, 3, 1),)
    ]


def test_merged_data_files_contain_only_current_rows(spark, data_dir, output):
    lines = [line(1), line(2), line(3, at="2024-02-01")]
    input_dir = append_input_files(
        data_dir,
        invoice_lines=lines,
        invoice_revisions=[make_revision(1, 1, "2024-03-02", voided=True)],
    )
    files = updates.merge_invoice_revisions(spark, input_dir, output.path).inputFiles()
    assert to_sorted_rows(spark.read.parquet(*files), "invoice") == [("2",), ("3",)]
    assert to_sorted_rows(
        spark.read.parquet(*[file for file in files if "/commit=1/" in file]), "invoice"
    ) == [("3",)]


def test_live_tables_deduplicate_redelivered_lines(spark, data_dir, output):
    feed = [
        make_feed_line(1),
        make_feed_line(2),
        make_feed_line(3, customer=None),
        make_feed_line(4, quantity=0),
    ]
    for batch in (feed[:3] * 2, feed):
        intake.stream_clean_split(
            spark, append_input_files(data_dir, line_feed=batch), output.path
        )
    line_ids = [
        to_sorted_rows(output.table(f"live/{name}").read(), "line_id")
        for name in ("valid", "known", "rejected")
    ]
    assert line_ids == [[(1,), (2,), (3,)], [(1,), (2,)], [(4,)]]


def test_late_sales_are_written_to_separate_table(spark, data_dir, output):
    feed = [
        make_feed_line(1, sent="2024-01-17"),
        make_feed_line(2, sent="2024-01-17 00:00:01", price="5.00"),
    ]
    daily_kpis_df = sales.stream_daily_kpis(
        spark, append_input_files(data_dir, line_feed=feed * 2), output.path
    )
    assert to_sorted_rows(
        daily_kpis_df, "line_count", "revenue", "late_count", "late_revenue"
    ) == [(1, 1.0, 1, 5.0)]
    assert to_sorted_rows(output.table("late_sales").read(), "line_id", "amount") == [
        (2, Decimal(5))
    ]


def test_late_line_within_inactivity_gap_retracts_reactivation(spark, data_dir, output):
    input_dir = append_input_files(
        data_dir,
        invoice_lines=[line(at="2024-01-01")],
        line_feed=[make_feed_line(1, at="2024-10-01")],
    )
    assert to_sorted_rows(
        customers.stream_reactivations(spark, input_dir, output.path), "silent_days"
    ) == [(274,)]
    append_input_files(data_dir, line_feed=[make_feed_line(2, at="2024-05-15")])
    assert (
        to_sorted_rows(customers.stream_reactivations(spark, input_dir, output.path))
        == []
    )


def test_pair_counts_are_backfilled_when_product_becomes_frequent(
    spark, data_dir, output
):
    for batch in ([(1, "A"), (1, "B")], [(2, "A")], [(2, "B"), (3, "C")]):
        feed = [
            make_feed_line(invoice * 100 + ord(code), invoice=invoice, code=code)
            for invoice, code in batch
        ]
        result_df = pairs.stream_pair_counts(
            spark, append_input_files(data_dir, line_feed=feed), output.path
        )
    assert to_sorted_rows(result_df, "code_a", "code_b", "pair_count", "lift") == [
        ("A", "B", 2, 1.5)
    ]


def test_cluster_state_store_is_disk_backed_and_survives_restart(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    for feed in ([make_feed_line(1)], [make_feed_line(1), make_feed_line(2)]):
        result_df = sales.stream_order_totals(
            spark, append_input_files(data_dir, line_feed=feed), output.path
        )
    assert to_sorted_rows(result_df, "line_count", "product_count") == [(2, 1)]
    assert any(Path(output.path).rglob("*.changelog"))
    assert not any(spark.conf.get(conf_key, None) for conf_key in runner.STATE_ON_DISK)


def test_stream_with_trigger_interval_runs_until_stopped(spark, data_dir, output):
    def wait_for_batches(batch_count: int) -> None:
        deadline = time.monotonic() + 120
        while len(output.table("live_orders").folders()) < batch_count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    input_dir = append_input_files(data_dir, line_feed=[make_feed_line(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sales.stream_order_totals, spark, input_dir, output.path, "1 second"
        )
        try:
            wait_for_batches(batch_count=1)
            append_input_files(data_dir, line_feed=[make_feed_line(2)])
            wait_for_batches(batch_count=2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_rows(future.result(), "invoice", "line_count") == [("1", 2)]


@pytest.mark.parametrize(
    "name",
    [
        "append_feed_to_sales",
        "upsert_customer_totals",
        "merge_invoice_revisions",
        "stream_segment_sales",
    ],
)
def test_job_fails_when_historical_input_changes(spark, data_dir, output, name):
    input_dir = append_input_files(
        data_dir, invoice_lines=[line(1)], line_feed=[], invoice_revisions=[]
    )
    JOBS[name](spark, input_dir, output.path)
    append_input_files(data_dir, invoice_lines=[line(2)])
    with pytest.raises(ValidationError, match="invoice_lines has changed"):
        JOBS[name](spark, input_dir, output.path)


@pytest.mark.parametrize(
    "name", ["stream_segment_sales", "stream_reactivations", "stream_churn_scores"]
)
def test_micro_batch_does_not_read_tables_written_by_earlier_batches(
    spark, data_dir, output, monkeypatch, name
):
    def guarded_read(table: Table, original_read=Table.read):
        assert not spark.streams.active
        return original_read(table)

    input_dir = append_input_files(
        data_dir, invoice_lines=[line(at="2023-01-01")], line_feed=[make_feed_line(1)]
    )
    JOBS[name](spark, input_dir, output.path)
    append_input_files(data_dir, line_feed=[make_feed_line(2)])
    monkeypatch.setattr(Table, "read", guarded_read)
    assert JOBS[name](spark, input_dir, output.path).count() == 1


def test_pairs_are_pruned_when_products_become_infrequent_and_recounted_when_frequent_again(
    spark, data_dir, output
):
    def stream_baskets(baskets: dict[int, str]):
        feed = [
            make_feed_line(0, invoice=invoice, code=code)
            for invoice, codes in baskets.items()
            for code in codes
        ]
        return pairs.stream_pair_counts(
            spark, append_input_files(data_dir, line_feed=feed), output.path
        )

    assert to_sorted_rows(stream_baskets({1: "AB", 2: "AB"}), "pair_count") == [(2,)]
    stream_baskets(dict.fromkeys(range(10, 2600), "C"))
    assert pairs.PairCounts(output).pairs.read().isEmpty()
    assert to_sorted_rows(
        stream_baskets(dict.fromkeys(range(3, 7), "AB")),
        "code_a",
        "code_b",
        "pair_count",
    ) == [("A", "B", 6)]
