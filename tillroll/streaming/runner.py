"""Run streaming queries that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import is_local
from tillroll.sources.increments import with_version
from tillroll.sources.tables import Table

# Without a watermark, state outgrows the executor heap, so clusters keep it on disk in RocksDB.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Flow(NamedTuple):
    """A streaming DataFrame and the sink table that its micro-batches are appended to.

    A ``versioned`` flow tags rows with the batch ID, which ``get_latest_records`` uses to find each key's latest row.
    The ``then`` callback receives each batch's written rows and its load label. It must use the same label for
    its own writes, so that a batch replayed after a restart performs only the missing writes.
    """

    rows: DataFrame
    table: Table
    then: Callable[[DataFrame, str], object] | None = None
    versioned: bool = False

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, then pass the written rows to the ``then`` callback, if any."""
        label = f"batch#{batch_id}"
        if label in self.table.loads():
            # The rows are already committed, but streaming state only advances if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        written_df = self.table.append(
            with_version(batch_df, batch_id) if self.versioned else batch_df, label
        )
        if self.then:
            self.then(written_df, label)


def run_flows(spark: SparkSession, *flows: Flow, interval: str | None = None) -> None:
    """Process all available files or, given a trigger ``interval``, keep running until a flow fails or all stop."""
    # Spark never coalesces streaming state partitions, and the default of 200 is too many for local mode.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    queries = []
    try:
        with _default_settings(
            spark, local_settings if is_local(spark) else STATE_ON_DISK
        ):
            queries.extend(_start(flow, interval) for flow in flows)
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    for flow in flows:
        if not flow.table.exists():
            # No file has arrived yet. Write an empty batch so that readers find empty tables, not missing ones.
            flow.publish(spark.createDataFrame([], flow.rows.schema), batch_id=-1)


def _start(flow: Flow, interval: str | None) -> StreamingQuery:
    writer = (
        flow.rows.writeStream.foreachBatch(flow.publish)
        .outputMode("update")
        .option("checkpointLocation", (flow.table.location / "_checkpoint").path)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of the ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
