"""Write pages to WARC archives, and read archives into a DataFrame of records.

Tasks stream whole files through PyArrow's file systems, so a folder can be local, on HDFS or in
an object store. Each archive is handled by a single task, which holds one batch of records in memory at a time.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.tasks import prepare_workers, get_shuffle_partitions, working_tables
from tillroll.llm.warc_records import (
    Record,
    content_length,
    build_gzip_member,
    labelled_digest,
    read_records,
)
from tillroll.operators.lookups import find_hot_keys, salted_join
from tillroll.sources.files import Location
from tillroll.sources.scratch import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 * 2**20

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Eagerly write one record per row of ``pages`` to a new folder; return each archive's ``path`` and ``n_records``.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is stored as a response
    and the others as revisits of it. Rows that tie for that id are all responses, and a row with a null
    id becomes a revisit if any duplicate has an id.

    A null ``url`` becomes 'about:blank'. Other columns are ignored, and empty input writes no file.
    An archive becomes visible only once it is complete, and a retried task overwrites it.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    uri = target.uri()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        members = (build_gzip_member(*_row_to_record(row, date), level) for row in rows)
        if first := next(members, None):
            path = f"{uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.record_batch(
                {
                    "path": [path],
                    "n_records": [_write_archive(path, chain([first], members))],
                }
            )

    with working_tables(pages.sparkSession) as store:
        payload = coalesce("html", lit("")).cast("binary")
        # Deduplicate on SHA-256, because SHA-1 has known collisions.
        content_hash = unhex(sha2(payload, 256))
        hashed = pages.select(
            "page_id", "url", payload.alias("payload"), content_hash.alias("content")
        )
        groups = hashed.where(length("payload") >= min_revisit_bytes).groupBy("content")
        duplicates = store(
            groups.agg(
                F.count("*").alias("n"), F.max("page_id").alias("original")
            ).where("n > 1")
        )
        joined = salted_join(
            hashed,
            duplicates.drop("n"),
            "content",
            find_hot_keys(duplicates.select("content", "n")),
            "left",
        )
        original_id = when(~col("original").eqNullSafe(col("page_id")), col("original"))
        id_columns = {
            "page_id": col("page_id").cast("string"),
            "original": original_id.cast("string"),
        }
        return materialise(
            joined.withColumns(id_columns).mapInArrow(
                write_partition, "path string, n_records long"
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every '.warc.gz' file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return reader.load(folder).select("path")


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives in the ``path`` column into one row per record, verifying framing and digests.

    ``payload_digest`` is hex-encoded. A revisit has a null ``payload``, but carries the length and digest
    of the original. A corrupt record fails the job if ``strict`` is set; otherwise it produces a row with
    an ``error`` and the rest of the file is still read. Null and duplicate paths are dropped.
    """
    spark = archives.sparkSession
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_archive(path, strict)

    paths = archives.select("path").dropna()
    num_partitions = max(1, min(4 * paths.count(), 4 * get_shuffle_partitions(spark)))
    return (
        paths.repartition(num_partitions, "path")
        .distinct()
        .mapInArrow(read_partition, from_arrow_schema(_RECORD))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from the response it refers to, or null if that is missing.

    ``records`` should already be materialised.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    others = records.where(~is_revisit)
    originals = (
        others.select(col("record_id").alias("refers_to"), "payload")
        .dropna()
        .dropDuplicates(["refers_to"])
    )
    hot_keys = find_hot_keys(revisits.groupBy("refers_to").count())
    return others.unionByName(
        salted_join(revisits, originals, "refers_to", hot_keys, "left")
    )


def _row_to_record(row: dict, date: str) -> tuple[dict[str, str | None], bytes]:
    def build_record_id(*parts: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, row['content'], *parts))).urn}>"

    payload = row["payload"]
    page_id = row["page_id"]
    original_id = row["original"]
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": (
            build_record_id(page_id)
            if page_id is not None
            else build_record_id(None, row["url"])
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id and quote(page_id),
    }
    if original_id is None:
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id),
    }
    return (
        headers | revisit_headers | {"Refers-To-Page-ID": quote(original_id)},
        http_head,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path.

    Hadoop leaves paths unescaped and uses the s3a and s3n schemes, neither of which PyArrow supports.
    """
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@") if ":/" in uri else uri
    )


def _write_archive(uri: str, members: Iterator[bytes]) -> int:
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            stream.write(member)
            count += 1
    fs.move(temp_path, path)
    return count


def _read_archive(uri: str, strict: bool) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_file(path) as stream:
        for record in read_records(stream):
            if record.error and strict:
                raise ValueError(f"{uri} at byte {record.offset}: {record.error}")
            rows.append(_record_to_row(uri, record))
            buffered_bytes += len(record.payload or b"") + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": get_header("page-id") and unquote(get_header("page-id")),
        "payload": record.payload,
        "payload_bytes": (
            content_length(record.http_headers)
            if record.payload is None
            else len(record.payload)
        ),
        "payload_digest": record.payload_digest and record.payload_digest.hex(),
        "refers_to": get_header("warc-refers-to"),
        "refers_to_page_id": get_header("refers-to-page-id")
        and unquote(get_header("refers-to-page-id")),
        "error": record.error,
    }
