"""Web archives stored as seekable Zstandard bundles of WARC records, with deduplicated payloads.

An archive folder contains ``bundles/*.warc.zst`` and a Parquet ``index``. Records are grouped into
independent frames, and each bundle ends in a seek table (``seekable_zstd``). The index maps every
record id to its bundle, frame and offset within the frame, so fetching a record decompresses only
one frame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hoopline.functions import named_columns
from hoopline.llm import task_files
from hoopline.llm.arrays import iter_slices
from hoopline.llm.frames import map_batches
from hoopline.llm.seekable_zstd import (
    CorruptBundleError,
    SeekableReader,
    SeekableWriter,
)
from hoopline.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    parse_record,
    parse_records,
)
from hoopline.storage import checkpoint, scratch_tables

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_SCHEMA = _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
_BYTES_PER_BATCH = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write and index a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``folder`` is an absolute path or URI on shared storage and must not already contain an index.
    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the record with the smallest ``page_id`` is written as a response and the others
    as revisits of it. Frames and bundles roll over at ``frame_bytes`` and ``bundle_bytes`` of
    uncompressed data. The deduplication aggregate shuffles digests rather than payloads.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and null page
    ids sort last. The record id is a hash of the three columns and breaks ties between equal page
    ids, so rows that match on all three produce identical records. Other columns are ignored, and
    empty input produces an empty archive.
    """
    date = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    name_based_uuid = (
        "regexp_replace(md5(to_json(struct(page_id, url, digest))), "
        "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )
    records = (
        pages.selectExpr(
            "CAST(page_id AS BIGINT)",
            "make_valid_utf8(url) AS url",
            "CAST(coalesce(html, '') AS BINARY) AS payload",
        )
        .selectExpr(
            "*",
            "sha2(payload, 256) AS digest",
            "octet_length(payload) AS payload_bytes",
        )
        .selectExpr("*", f"{name_based_uuid} AS record_id")
    )
    originals = (
        records.where(f"payload_bytes >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            *named_columns(
                first="min(struct(page_id IS NULL, page_id, record_id))",
                copies="count(*)",
            )
        )
        .where("copies > 1")
        .selectExpr("digest", "first.record_id AS original")
    )
    write_partition = partial(
        _write_bundles,
        f"{folder}/bundles",
        f"{date:%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes,
        bundle_bytes,
    )
    with scratch_tables(pages.sparkSession) as materialize:
        # Materializing gives Spark the table size and lets AQE split partitions skewed by a hot digest.
        records_with_refs = (
            records.join(materialize(originals), "digest", "left")
            .withColumn("refers_to_record", F.nullif("original", "record_id"))
            .drop("original")
        )
        map_batches(
            records_with_refs, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each ``record_id`` and ``page_id`` with its bundle, frame, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all records from the bundles, adding ``refers_to``: the page id of a revisit's original.

    Each response payload is validated against its size and digest, even if it is not returned. A
    revisit has the size and digest of the original payload, and an empty ``payload``.
    """
    index = read_index(spark, folder)
    bundles = index.select("bundle").distinct()
    schema = _RECORD_SCHEMA if with_payloads else _HEADER_SCHEMA
    records = bundles.repartition(max(bundles.count(), 1)).mapInArrow(
        partial(_read_bundles, f"{folder}/bundles", schema), from_arrow_schema(schema)
    )
    page_lookup = index.selectExpr(
        "record_id AS holder", "page_id AS refers_to"
    ).distinct()
    return (
        # Responses join on their own id, since null join keys would all land in one partition.
        records.withColumn("holder", F.coalesce("refers_to_record", "record_id"))
        # Force a sort-merge join: Spark sizes the records from the bundle list and would broadcast them.
        .join(checkpoint(page_lookup).hint("merge"), "holder")
        .withColumn(
            "refers_to", F.when(F.col("record_type") == REVISIT, F.col("refers_to"))
        )
        .drop("holder")
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    index_entries = read_index(record_ids.sparkSession, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    return (
        index_entries.repartition("bundle")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            partial(_read_indexed_records, f"{folder}/bundles"),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    for first_row in rows:
        bundle_name = task_files.unique_file_name(".warc.zst")
        index_entries = []
        bytes_written = 0
        with task_files.create(folder, bundle_name) as file:
            writer = SeekableWriter(file, frame_bytes)
            for row in chain([first_row], rows):
                record = WarcRecord(record_type=RESPONSE, date=date, **row)
                if record.refers_to_record:
                    record = record._replace(record_type=REVISIT, payload=b"")
                data = record.to_bytes()
                frame, offset = writer.append(data)
                index_entries.append(
                    (
                        record.record_id,
                        record.page_id,
                        bundle_name,
                        frame,
                        offset,
                        len(data),
                    )
                )
                bytes_written += len(data)
                if bytes_written >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_entries)), _INDEX_SCHEMA)


def _validate_and_batch(
    records: Iterator[WarcRecord], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Validate each response payload and yield the records in size-bounded batches."""
    rows, batch_bytes = [], 0
    for record in records:
        size_and_digest = (
            len(record.payload),
            hashlib.sha256(record.payload).hexdigest(),
        )
        if record.record_type == RESPONSE and size_and_digest != (
            record.payload_bytes,
            record.digest,
        ):
            raise CorruptBundleError(
                f"The payload of {record.record_id} does not match its digest"
            )
        rows.append(record._asdict())
        batch_bytes += len(record.payload) + len(record.url) + 256
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_bundles(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with task_files.open_seekable(folder, row["bundle"]) as file:
            reader = SeekableReader(file)
            frames = map(reader.frame, range(len(reader)))
            yield from _validate_and_batch(
                chain.from_iterable(map(parse_records, frames)), schema
            )


def _read_indexed_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records(
        reader: SeekableReader, entries: Iterator[dict]
    ) -> Iterator[WarcRecord]:
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            frame = reader.frame(frame_index)
            yield from (
                parse_record(frame, entry["offset"])[0] for entry in frame_entries
            )

    for bundle, entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with task_files.open_seekable(folder, bundle) as file:
            yield from _validate_and_batch(
                iter_records(SeekableReader(file), entries), _RECORD_SCHEMA
            )
