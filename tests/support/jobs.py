"""Helpers for running jobs concurrently, loading reference SQL, injecting failures and reading plan metrics."""

import importlib
import importlib.util
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import JOBS
from tillroll.sources.files import Location

STOP_MESSAGE = "stopped on purpose"


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in JOBS if (statement := _get_reference_sql(name))
}


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool for the ``name`` parameter of each selected test using the calling fixture.

    Plan compilation dominates runtime on small data, so several jobs run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def planned_as_for_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large-scale execution with many shuffle partitions, small Arrow batches and no automatic broadcasts."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_before(path_part: str) -> Iterator[set[str]]:
    """Fail the first attempt at each table commit whose path contains ``path_part``, after its data is written."""
    original_publish = Location.publish_text
    failed_paths = set()

    def publish_on_second_attempt(location: Location, text: str) -> None:
        if (
            path_part in location.path
            and "_manifests" in location.path
            and location.path not in failed_paths
        ):
            failed_paths.add(location.path)
            raise InterruptedError(STOP_MESSAGE)
        original_publish(location, text)

    with mock.patch.object(Location, "publish_text", publish_on_second_attempt):
        yield failed_paths


def retry_until_complete(job: Callable, *args, **kwargs):
    """Retry the job after each failure injected by ``stopping_before``.

    Failures are matched by message because streaming queries wrap them in their own exception type.
    """
    while True:
        try:
            return job(*args, **kwargs)
        except Exception as error:
            if STOP_MESSAGE not in str(error):
                raise


def _collect_plan_nodes(df: DataFrame, name_prefix: str) -> list:
    """Execute ``df`` and return the nodes of its executed plan whose names start with ``name_prefix``."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        nodes += [node] * node.nodeName().startswith(name_prefix)
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return nodes


def collect_shuffle_stages(df: DataFrame) -> list:
    """Execute ``df`` and return the shuffle stages of its executed plan."""
    return _collect_plan_nodes(df, "ShuffleQueryStage")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by Parquet scans."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in _collect_plan_nodes(df, "Scan parquet")
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(
        stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
        for stage in collect_shuffle_stages(df)
    )


def measure_max_task_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the size in bytes of its largest shuffle partition."""
    map_stats = [stage.mapStats() for stage in collect_shuffle_stages(df)]
    return max(
        max(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    )
