"""Tests that pages round-trip through WARC archives unchanged and that corruption is detected."""

import gzip
import hashlib
import io
from collections import Counter
from unittest import mock

import pytest

from tests.llm.corpus import text_of, add_conflicting_columns
from tests.support.compare import to_sorted_rows
from tillroll.llm import queries, warc
from tillroll.llm.warc_records import build_gzip_member, labelled_digest, read_records


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def member(payload: bytes) -> bytes:
    return build_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)},
        payload,
        6,
    )


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    """Build a valid gzip member containing a deliberately corrupted WARC record."""
    return gzip.compress(gzip.decompress(member(b"second")).replace(old, new))


def test_records_are_framed_by_length_and_offsets_point_to_gzip_members():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        member(b"nested"),
        text_of(1, 99_000).encode(),
    ]
    archive = b"".join(map(member, payloads))
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.error) for record in records] == [
        (payload, None) for payload in payloads
    ]
    assert all(
        archive[record.offset :].startswith(member(record.payload))
        for record in records
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (make_corrupt_record(b"second", b"secund"), "block-digest does not match"),
        (
            build_gzip_member(
                {"WARC-Payload-Digest": labelled_digest(b"other")}, b"second", 6
            ),
            "payload-digest does not",
        ),
        (make_corrupt_record(b"Length: 6", b"Length: 5"), "Content-Length"),
        (make_corrupt_record(b"Length: 6", b"Length: 999999999999"), "Content-Length"),
        (make_corrupt_record(b"Length: 6", b"Length: six"), "Content-Length"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (member(b"second")[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "header check"),
    ],
    ids=range(8),
)
def test_reader_reports_corrupt_record_and_continues(damaged, message):
    first, second, third = read_records(
        io.BytesIO(member(b"first") + damaged + member(b"third"))
    )
    assert (first.payload, second.payload, third.payload) == (b"first", None, b"third")
    assert message in second.error


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut off.warc.gz").write_bytes(
        member(b"first") + member(b"second")[:-20]
    )
    archives_df = warc.list_archives(spark, str(tmp_path))
    assert to_sorted_rows(warc.read_warc(archives_df, strict=False), "error") == [
        ("the file ends within a record",),
        (None,),
    ]
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_warc(archives_df).collect()


def test_edge_cases_and_duplicate_pages_round_trip(spark, cluster_like, tmp_path):
    large_html = "é" * 500
    small_html = "e" * 999
    tied_html = "t" * 2000
    rows = [
        (page_id, "http://a.example/", large_html) for page_id in range(100, 400)
    ] + [(None, None, large_html)]
    rows += [
        (1, "http://a.example/é \r\nWARC-Type: forged", small_html),
        (2, "", small_html),
        (3, None, None),
        (4, "u", ""),
    ]
    rows += [
        (5, "u", tied_html),
        (6, "u", tied_html),
        (6, "u", tied_html),
        (7, "u", text_of(1, 400_000)),
    ]
    archives_df = warc.write_warc(pages(spark, rows), str(tmp_path / "crawl"))
    assert sum(count for _, count in archives_df.collect()) == len(rows)

    records_df = warc.read_warc(warc.list_archives(spark, str(tmp_path / "crawl")))
    revisits = dict(
        to_sorted_rows(
            records_df.filter("record_type = 'revisit'"), "page_id", "refers_to_page_id"
        )
    )
    assert revisits == {str(page_id): "399" for page_id in range(100, 399)} | {
        None: "399",
        "5": "6",
    }
    payloads = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in rows
    ]
    expected = Counter(
        (page_id, data, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads
    )
    resolved_df = warc.resolve_revisits(records_df)
    assert (
        Counter(
            to_sorted_rows(
                resolved_df, "page_id", "payload", "payload_bytes", "payload_digest"
            )
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, rows), str(tmp_path / "crawl"))


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert warc.read_warc(
        warc.write_warc(pages(spark, []), str(tmp_path / "crawl"))
    ).isEmpty()


def test_round_trip_report_matches_sample_pages(spark, small_shop):
    expected_df = queries.read_table(spark, small_shop, "pages").selectExpr(
        "page_id", "octet_length(html)", "sha1(html)"
    )
    report_df = queries.archive_round_trip(spark, small_shop)
    assert to_sorted_rows(
        report_df, "page_id", "payload_bytes", "payload_digest"
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("in_hadoop", "in_arrow"),
    [("s3a", "s3"), ("s3n", "s3"), ("s3", "s3"), ("hdfs", "hdfs")],
)
def test_maps_hadoop_uri_scheme_to_pyarrow_scheme(in_hadoop, in_arrow):
    # Mock the filesystem because the remote store does not exist.
    with mock.patch.object(warc, "FileSystem") as mock_filesystem:
        warc._resolve_filesystem(f"{in_hadoop}://store/my crawl/a.warc.gz")
    mock_filesystem.from_uri.assert_called_once_with(
        f"{in_arrow}://store/my%20crawl/a.warc.gz"
    )
