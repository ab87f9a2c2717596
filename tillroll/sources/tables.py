"""Atomic, idempotent table writes, so that an interrupted or rerun job neither loses nor duplicates rows.

Spark's plain overwrite and append are not atomic. Here every write goes to a new ``commit=N``
directory of the table and becomes visible only once a small manifest references it. Readers use the latest
manifest, so they never see a partial write. Nothing is deleted, and each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.sources.files import Location
from tillroll.sources.scratch import new_scratch_path
from tillroll.validation import ValidationError, require_schema

logger = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]

# Maximum concurrent partition files per task. Beyond this, Spark falls back to sorting the remaining rows.
MAX_OPEN_FILES = 128

# Keep buffers small: every open Parquet file holds a row group, and a page of each column, in memory.
_SMALL_BUFFER_OPTIONS = {"parquet.block.size": 8 * 2**20, "parquet.page.size": 2**17}

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_COMMIT = "commit"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key is in ``other_df`` (or is not, with 'left_anti'), using a null-safe join."""
    other_keys = other_df.select(*[col(name).alias(f"_other_{name}") for name in key])
    return df.join(
        other_keys, [col(name).eqNullSafe(col(f"_other_{name}")) for name in key], how
    )


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: storage layout, schema, active commits, and the commit of each completed load.

    For commits in which only some partitions are still active, ``parts`` lists those partition directories.
    """

    partition_by: list[str]
    file_format: str
    options: dict[str, str]
    schema: dict = field(default_factory=dict)
    commits: list[int] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)

    def loads_with(self, load: str, commit: int) -> dict[str, int]:
        """Return the completed loads with ``load`` added, dropping earlier labels with the same 'prefix#'."""
        prefix, sep, _ = load.partition("#")
        retained = {
            label: n
            for label, n in self.loads.items()
            if not (sep and label.startswith(prefix + sep))
        }
        return retained | {load: commit}

    def to_json(self) -> str:
        """Serialise to JSON, encoding consecutive commits as ranges so that repeated appends keep it small."""
        runs = [
            [commit for _, commit in run]
            for _, run in groupby(enumerate(self.commits), lambda x: x[1] - x[0])
        ]
        return json.dumps(
            asdict(self)
            | {"commits": [[run[0], run[-1]] if run[1:] else run[0] for run in runs]}
        )

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        """Deserialise a manifest written by ``to_json``."""
        fields = json.loads(text)
        if fields.pop("key", None):
            raise ValidationError(
                "this table holds unapplied merges; build it again in a new output folder"
            )
        runs = [
            range(run[0], run[1] + 1) if isinstance(run, list) else [run]
            for run in fields["commits"]
        ]
        return cls(**fields | {"commits": [commit for run in runs for commit in run]})


class Table:
    """A directory of Spark output that supports atomic append, full overwrite and partition overwrite.

    An optional ``load`` label makes a write idempotent: repeating a completed load is a no-op. An optional
    ``check`` validates the written rows before they are committed and aborts the write by raising.
    Every write returns the rows that its load stored.
    For labels that share a prefix, such as 'batch#7' and 'batch#8', only the latest is retained.

    The first write sets the partitioning and format, so later callers need only the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._version = 0
        self._known = _Manifest(list(partition_by), file_format, dict(options or {}))
        self.partition_by = self._manifest().partition_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest().commits)

    def loads(self) -> list[str]:
        """Return the labels of the completed loads, oldest first."""
        return list(self._manifest().loads)

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return self._current_folders(self._manifest())

    def unused_folders(self) -> list[str]:
        """Return the directories of overwritten or incomplete writes, safe to delete once no job uses the table."""
        manifest = self._manifest()
        referenced = {*manifest.commits, *manifest.loads.values()}
        commits = [
            int(name.partition("=")[2])
            for name in self.location.names()
            if name.startswith(f"{_COMMIT}=")
        ]
        return [self._folder(commit) for commit in sorted(set(commits) - referenced)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        manifest = self._manifest()
        if not manifest.commits:
            raise FileNotFoundError(
                f"nothing has been published at {self.location.path}"
            )
        return self._rows(manifest, self._current_folders(manifest))

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by a completed load, even if they have since been overwritten."""
        manifest = self._manifest()
        return self._rows(manifest, [self._folder(manifest.loads[load])])

    def replace(
        self, df: DataFrame, load: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        return self._publish(df, load, check, keep_earlier=False)

    def append(
        self, df: DataFrame, load: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Append ``df`` to the table."""
        return self._publish(df, load, check, keep_earlier=True)

    def replace_partitions(
        self, df: DataFrame, values: Collection[str | None], load: str | None = None
    ) -> DataFrame:
        """Overwrite with ``df`` the partitions whose first partition column, as a string, is in ``values``."""
        if not self.partition_by:
            raise ValueError("the table has no partitions")
        return self._publish(
            df, load, None, True, {value or _NULL_PARTITION for value in values}
        )

    def _publish(
        self,
        df: DataFrame,
        load: str | None,
        check: Check | None,
        keep_earlier: bool,
        replaced: Collection[str] = (),
    ) -> DataFrame:
        current = self._manifest()
        next_manifest = self._next_manifest()
        if load in current.loads:
            return self.read_load(load)
        retained, parts = (current.commits, current.parts) if keep_earlier else ([], {})
        if retained:
            require_schema(
                self.location.path, df.schema, StructType.fromJson(current.schema)
            )
        if replaced:
            parts = {
                str(commit): names
                for commit in retained
                if (names := self._parts_left(current, commit, replaced))
            }
            retained = list(map(int, parts))

        # Skip commit numbers taken by incomplete writes, so that a new write never mixes with stale files.
        commit = max(current.commits, default=0) + 1
        while Location(self.spark, self._folder(commit)).exists():
            commit += 1
        loads = current.loads if load is None else current.loads_with(load, commit)
        updated = replace(
            current,
            schema=df.schema.jsonValue(),
            commits=[*retained, commit],
            loads=loads,
            parts=parts,
        )

        writer = _partition_writer(df) if updated.partition_by else df.write
        writer = writer.format(updated.file_format).options(**updated.options)
        writer.save(self._folder(commit), partitionBy=updated.partition_by or None)
        written_df = self._rows(updated, [self._folder(commit)])
        if check:
            check(written_df)
        next_manifest.publish_text(updated.to_json())
        logger.info("Published %s", self._folder(commit))
        return written_df

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        cached_version, step = self._version, 1
        while step:
            if self._next_manifest(step).exists():
                self._version, step = self._version + step, 2 * step
            else:
                step //= 2
        if self._version > cached_version:
            self._known = _Manifest.from_json(self._next_manifest(0).read_text())
        return self._known

    def _next_manifest(self, offset: int = 1) -> Location:
        return self.location / f"_manifests/{self._version + offset:012d}.json"

    def _folder(self, commit: int) -> str:
        return f"{self.location.path}/{_COMMIT}={commit}"

    def _parts_left(
        self, manifest: _Manifest, commit: int, replaced: Collection[str]
    ) -> list[str]:
        names = (
            manifest.parts.get(str(commit))
            or Location(self.spark, self._folder(commit)).names()
        )
        return sorted(
            name
            for name in names
            if "=" in name and unquote(name.partition("=")[2]) not in replaced
        )

    def _current_folders(self, manifest: _Manifest) -> list[str]:
        paths = []
        for commit in manifest.commits:
            commit_dir = self._folder(commit)
            paths += [
                f"{commit_dir}/{name}" for name in manifest.parts.get(str(commit), ())
            ] or [commit_dir]
        return paths

    def _rows(self, manifest: _Manifest, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.format(manifest.file_format).options(
            **manifest.options, basePath=self.location.path
        )
        return reader.schema(schema).load(paths).select(*schema.fieldNames())


class Output:
    """The output directory for a job's tables. Defaults to a scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark)

    def table(self, name: str, **table_kwargs) -> Table:
        """Return the named table in this directory; ``table_kwargs`` are forwarded to ``Table``."""
        return Table(self.spark, f"{self.path}/{name}", **table_kwargs)

    def file(self, name: str) -> Location:
        """Return the location of the named file in this directory."""
        return Location(self.spark, f"{self.path}/{name}")


def _partition_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that writes partition files concurrently, avoiding Spark's default sort and spill.

    An existing session limit on open files is respected. Otherwise the limit is set and never restored, since
    unsetting it could break a write that another thread has already planned without a sort.
    """
    if df.sparkSession.conf.get(_MAX_OPEN_FILES_SETTING, None) is None:
        df.sparkSession.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    return df.write.options(**_SMALL_BUFFER_OPTIONS)
