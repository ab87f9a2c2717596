"""Tests for published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tests.support.compare import to_sorted_rows
from tests.support.jobs import count_scanned_rows, count_shuffled_rows, stopping_before
from tillroll.operators import lookups
from tillroll.sources import increments, scratch
from tillroll.sources.files import Location
from tillroll.sources.increments import (
    accumulate_totals,
    append_with_new_flag,
    append_unseen,
    get_latest_records,
    prefilter_by_column,
    upsert,
)
from tillroll.validation import ValidationError, require_equal


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "name string, value bigint")


@pytest.fixture
def names(frame):
    return lambda *keys: frame(*[(key, 0) for key in keys]).select("name")


def test_replace_preserves_snapshot_for_existing_readers(output, frame):
    table = output.table("t")
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    output.table("t").replace(frame(("b", 2)))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_append_is_idempotent_per_load_id(output, frame):
    table = output.table("t")
    table.append(frame(("a", 1)), "monday")
    table.append(frame(("b", 2)), "tuesday")
    assert to_sorted_rows(table.append(frame(("c", 3)), "monday")) == [("a", 1)]
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_interrupted_write_is_not_visible_and_can_be_retried(output, frame):
    table = output.table("t")
    with stopping_before("_manifests"), pytest.raises(InterruptedError):
        table.append(frame(("lost", 0)), "monday")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame(("a", 1)), "monday")
    assert to_sorted_rows(table.read()) == [("a", 1)]


def test_unused_folders_lists_only_unreferenced_folders(output, frame):
    table = output.table("t")
    table.replace(frame(("a", 1)), "initial")
    table.replace(frame(("b", 2)))
    replaced_folders = table.folders()
    table.replace(table.read())
    assert table.unused_folders() == replaced_folders


def test_failed_validation_preserves_existing_data(output, frame):
    table = output.table("t")
    table.replace(frame(("a", 1)))
    with pytest.raises(ValidationError, match="found 0, expected 1"):
        table.replace(
            frame(), check=lambda staged_df: require_equal("rows", staged_df.count(), 1)
        )
    assert to_sorted_rows(table.read()) == [("a", 1)]


def test_write_conflict_fails_without_overwriting_concurrent_commit(output, frame):
    with pytest.raises(FileExistsError):
        output.table("t").append(
            frame(("slow", 1)),
            check=lambda _: output.table("t").append(frame(("fast", 2))),
        )
    assert to_sorted_rows(output.table("t").read()) == [("fast", 2)]


def test_append_rejects_schema_mismatch(output, frame):
    table = output.table("t")
    table.append(frame(("a", 1)))
    with pytest.raises(ValidationError):
        table.append(frame(("a", 1)).drop("value"))


def test_upsert_replaces_or_deletes_all_rows_for_each_key(output, frame, names):
    table = output.table("t", partition_by=["value"])
    table.replace(frame(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    upsert(
        table,
        frame(("a", 3), (None, 2), ("d", 1), ("d", 1)),
        names("a", "b", "d", None),
    )
    assert to_sorted_rows(table.read()) == [
        ("a", 3),
        ("c", 1),
        ("d", 1),
        ("d", 1),
        (None, 2),
    ]
    upsert(table, frame(("b", 5)), names("b", "d", None))
    assert to_sorted_rows(table.read()) == [("a", 3), ("b", 5), ("c", 1)]


def test_upsert_can_empty_partitions_with_null_or_escaped_values(output, frame, names):
    table = output.table("t", partition_by=["name"])
    table.replace(frame(("a/b=c", 1), ("d", 2), (None, 3)))
    for deleted_keys, expected_count in [((), 3), (("a/b=c", None), 1), (("d",), 0)]:
        upsert(table, frame(), names(*deleted_keys))
        assert table.read().count() == expected_count


def test_rejects_table_with_unapplied_merges(output):
    output.file("t/_manifests/000000000001.json").publish_text(
        '{"key": ["name"], "commits": [1, 2]}'
    )
    with pytest.raises(ValidationError, match="unapplied merges"):
        output.table("t")


def test_accumulate_totals_retains_rows_and_skips_committed_loads(output, frame):
    table = output.table("t")
    for load_id in ["1", "2", "3", "4", "2"]:
        accumulate_totals(table, frame(("all", 1), (load_id, 1)), ["name"], load_id)
    assert to_sorted_rows(get_latest_records(table.read(), ["name"])) == [
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("4", 1),
        ("all", 4),
    ]
    assert (len(table.folders()), table.read().count()) == (4, 8)


def test_reopened_table_preserves_partitioning(output, frame, names):
    output.table("t", partition_by=["value"]).replace(frame(("a", 1), ("b", 1)))
    reopened_table = output.table("t")
    upsert(reopened_table, frame(("a", 2)), names("a", "b"))
    assert to_sorted_rows(reopened_table.read()) == [("a", 2)]
    assert all("/value=2/" in file for file in reopened_table.read().inputFiles())


def test_append_unseen_deduplicates_within_and_across_loads(output, frame):
    table = output.table("t")
    append_unseen(table, frame(("a", 1), ("a", 1)), ["name"], "1")
    assert to_sorted_rows(
        append_unseen(table, frame(("a", 1), ("b", 2)), ["name"], "2")
    ) == [("b", 2)]
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_key_is_flagged_as_new_only_in_its_first_load(output, frame):
    table = output.table("t")
    append_with_new_flag(table, frame(("a", 1)), ["name"], "1")
    append_with_new_flag(table, frame(("a", 2)), ["name"], "2")
    assert to_sorted_rows(
        append_with_new_flag(table, frame(("a", 3), ("b", 1)), ["name"], "3")
    ) == [("a", 3, False), ("b", 1, True)]


def test_prefilter_skips_unrelated_parquet_pages_for_small_loads(spark, output):
    table = output.table("t")
    accumulate_totals(
        table,
        spark.range(400_000).selectExpr("id * 7919 % 400000 AS id", "1L AS value"),
        ["id"],
        "1",
    )
    for batch_df in (spark.range(5, 400_000, 300_000), spark.range(100_000, 101_000)):
        count_df = prefilter_by_column(table.read(), batch_df, "id").groupBy().count()
        assert count_scanned_rows(count_df) <= 50_000
        assert to_sorted_rows(count_df) == [(batch_df.count(),)]


@pytest.mark.parametrize("listed_keys", [1, 64])
def test_prefilter_matches_null_keys(frame, monkeypatch, listed_keys):
    monkeypatch.setattr(increments, "MAX_LISTED_KEYS", listed_keys)
    existing_df = frame(("a", 1), ("b", 2), (None, 3))
    assert to_sorted_rows(
        prefilter_by_column(existing_df, frame(("b", 0), (None, 0)), "name")
    ) == [("b", 2), (None, 3)]
    assert to_sorted_rows(prefilter_by_column(existing_df, frame(), "name")) == []


def test_materialise_writes_to_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
    ).as_uri()
    files = scratch.materialise(frame(("a", 1))).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=sc
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_metadata_overhead_stays_bounded_over_many_batches(spark, output):
    table = output.table("t")
    for batch_id in range(60):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch#{batch_id}"
        )
    manifest_sizes = [
        manifest.stat().st_size
        for manifest in sorted(Path(output.path).rglob("[0-9]*.json"))
    ]
    assert len(manifest_sizes) == 60 and set(manifest_sizes[10:]) == {
        manifest_sizes[10]
    }
    with mock.patch.object(
        Location, "exists", autospec=True, side_effect=Location.exists
    ) as mock_exists:
        assert output.table("t").loads() == ["batch#59"]
    assert mock_exists.call_count < 25
    table.replace(table.read())
    assert (table.read().count(), len(table.unused_folders())) == (60, 59)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, output, cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    table = output.table("t", partition_by=["value"])
    table.replace(spark.range(20_000).selectExpr("nullif(id, 0) AS name", "0 AS value"))
    updates_df = spark.range(10).selectExpr("nullif(id, 0) AS name", "1 AS value")
    with mock.patch.object(
        table, "replace_partitions", wraps=table.replace_partitions
    ) as mock_replace_partitions:
        upsert(table, updates_df, updates_df.select("name"))
    assert count_shuffled_rows(mock_replace_partitions.call_args.args[0]) < 100
    assert to_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 19_990),
        (1, 10),
    ]


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, output, request):
    sc = spark.sparkContext
    table = output.table("t", partition_by=["value"])
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    sc.setLocalProperty("spark.jobGroup.id", "partitioned write")
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id AS name", "id % 49 AS value"
        )
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(
        status_tracker.getJobInfo, status_tracker.getJobIdsForGroup("partitioned write")
    )
    assert {
        status_store.lastStageAttempt(stage_id).peakExecutionMemory()
        for job in jobs
        for stage_id in job.stageIds
    } == {0}
    assert sorted(to_sorted_rows(table.read())) == [
        (name, name % 49) for name in range(20_000)
    ]
