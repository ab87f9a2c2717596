"""Helpers for running this package's batch functions in Spark tasks with bounded memory and disk usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, run_offsets
from tillroll.sources.files import Location
from tillroll.sources.scratch import new_scratch_path, short_lived_tables

Store = Callable[[DataFrame], DataFrame]

ARROW_BATCH_BYTES = 11 * 2**20
SLICE_BYTES = 2**20

# Fixed per-row overhead added to the content size, so that batches of empty texts stay bounded.
ROW_BYTES = 64

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices with at most roughly ``max_bytes`` of ``text``. Rows are never split."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _compute_slice_ranges(batch["text"], max_bytes):
                yield from func(batch.slice(start, length))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def add_computed_columns(
    df: DataFrame, func: Callable[..., pa.Array], fields: str, *inputs: Column | str
) -> DataFrame:
    """Apply ``func`` to slices of ``inputs`` and add the ``fields`` of the resulting struct array as columns.

    The first input determines the slice size. Only the inputs are serialised to Python. Columns of
    ``df`` with the same name as a field are replaced, and all others are preserved.
    """
    prepare_workers(df.sparkSession)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, length in _compute_slice_ranges(batch.field(0), SLICE_BYTES):
                yield func(*batch.slice(start, length).flatten())
        _release_memory()

    # Mark the UDF nondeterministic, or the optimiser evaluates it twice when a filter uses its result.
    compute_udf = arrow_udf(process_partition, f"struct<{fields}>").asNondeterministic()
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, compute_udf(struct(*inputs)))
    field_names = result_df.schema[result_col].dataType.names
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``rest`` struct to avoid collisions with temporary and output columns."""
    passthrough_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("rest"))


def unnest_passthrough_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return the select list that reverses ``nest_passthrough_columns``, with ``overrides`` for columns in ``docs``."""
    overrides["text"] = col("text")
    return [overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns]


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the column's data type as a DDL string."""
    return (
        StructType().add("name", df.schema[column].dataType).toDDL().partition(" ")[2]
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame in the shared directory until the context exits.

    Within the context, Spark deletes shuffle files after each action instead of waiting for garbage collection.
    Downstream stages read from the materialised tables, even after an executor is lost.
    """
    prepare_workers(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and set a small Arrow batch size, unless one is already configured.

    Each Python operator holds several off-heap copies of a batch. The setting must remain in
    place, since Spark reads it only when an action runs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        # The package was imported from an archive, which spark-submit already distributes to the workers.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    archive_path = (
        Location(spark, new_scratch_path(spark))
        / f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused and would otherwise retain their peak allocation while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _compute_slice_ranges(
    values: pa.Array, max_bytes: int
) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    bounds = run_offsets(
        lengths_to_offsets(sizes.fill_null(0).to_numpy() + ROW_BYTES)[:-1] // max_bytes
    )
    return zip(bounds[:-1].tolist(), np.diff(bounds).tolist(), strict=True)
