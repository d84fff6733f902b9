"""Round-trip tests for seekable Zstandard bundles and WARC archives. All pages are synthetic."""

from __future__ import annotations

import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from hoopline.llm.seekable_zstd import (
    CorruptBundleError,
    SeekableReader,
    SeekableWriter,
)
from hoopline.llm.warc import fetch_records, read_archive, read_index, write_archive
from hoopline.llm.warc_records import parse_records
from hoopline.session import create_local_df
from tests.llm.support import (
    add_clashing_columns,
    sort_null_safe,
    generate_text,
    collect_tuples,
)
from tests.support import june_timestamp

COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def make_pages(spark, rows):
    return add_clashing_columns(create_local_df(spark, rows, COLUMNS).coalesce(2))


def test_frames_are_read_independently_and_isolate_corruption():
    buffer = io.BytesIO()
    items = [bytes([n]) * (40 + n) for n in range(30)]
    writer = SeekableWriter(buffer, frame_bytes=200)
    locations = [writer.append(item) for item in items]
    writer.finish()
    assert buffer.getvalue().endswith(bytes.fromhex("80b1ea928f"))

    # Flip a bit to corrupt the first frame.
    buffer.getbuffer()[12] ^= 1
    reader = SeekableReader(buffer)
    assert len(reader) == locations[-1][0] + 1 > 5
    with pytest.raises(CorruptBundleError):
        reader.frame(0)
    for item, (frame, offset) in zip(items, locations):
        assert frame == 0 or reader.frame(frame)[offset : offset + len(item)] == item
    for truncated in (buffer.getvalue()[:-1], b""):
        with pytest.raises(CorruptBundleError):
            SeekableReader(io.BytesIO(truncated))


def test_archive_supports_lookup_by_id_and_standard_zstd_decompression(spark, tmp_path):
    rng, archive_dir = random.Random(0), str(tmp_path)
    rows = [(n, f"https://example.org/{n}", generate_text(rng, 80)) for n in range(200)]
    write_archive(
        make_pages(spark, rows),
        archive_dir,
        june_timestamp(1),
        frame_bytes=4000,
        bundle_bytes=40_000,
    )

    bundles = sorted((tmp_path / "bundles").iterdir())
    open_stream = zstandard.ZstdDecompressor().stream_reader
    decompressed = [
        open_stream(path.read_bytes(), read_across_frames=True).read()
        for path in bundles
    ]
    assert len(bundles) > 4 and decompressed[0].startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    records = list(parse_records(b"".join(decompressed)))
    assert (
        sorted(
            (record.page_id, record.url, record.payload.decode()) for record in records
        )
        == rows
    )
    assert {record.date for record in records} == {"2025-06-01T00:00:00Z"}
    assert len({record.record_id for record in records}) == len(rows)

    lookup_df = read_index(spark, archive_dir).filter("page_id % 7 = 0")
    fetched = collect_tuples(
        fetch_records(lookup_df, archive_dir), "page_id", "payload"
    )
    assert fetched == [(n, html.encode()) for n, _, html in rows[::7]]

    bundles[0].write_bytes(bundles[0].read_bytes()[:-3])
    with pytest.raises(PythonException, match="seek table"):
        read_archive(spark, archive_dir).collect()


def test_round_trips_edge_case_rows_and_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0🏀" * 50_000
    rows = [
        (5, "x://b", at_threshold, "revisit", -3),
        (5, "x://b", at_threshold, "revisit", -3),
        (-3, "x://a b\r\nWARC-Type: none", at_threshold, "response", None),
        (None, "x://c", at_threshold, "revisit", -3),
        (0, None, below_threshold, "response", None),
        (7, "", below_threshold, "response", None),
        (8, "x://d", None, "response", None),
        (9, "x://e", "", "response", None),
        *[(10, "x://f", embedded_headers, "response", None)] * 2,
    ]
    write_archive(make_pages(spark, [row[:3] for row in rows]), str(tmp_path))
    archive_df = read_archive(spark, str(tmp_path))

    def build_expected_row(page_id, _url, html, record_type, refers_to):
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else b""
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "digest",
        "payload",
    )
    assert collect_tuples(archive_df, *columns) == sort_null_safe(
        build_expected_row(*row) for row in rows
    )
    urls = dict(collect_tuples(archive_df, "page_id", "url"))
    assert (urls[-3], urls[0]) == ("x://a%20b%0D%0AWARC-Type:%20none", "about:blank")


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
