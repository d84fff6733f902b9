"""Write a corpus as range-coded token id files and read it back.

A token folder contains ``data/*.tok`` and a Parquet ``manifest`` with one row per *segment*. Each
file is a sequence of segments. A segment contains whole documents and can be decoded independently.
All numbers are little-endian::

    header      "HTOK", version, vocab size, doc count, block count     4 bytes and 4 x uint32
    documents   doc_id int64, has_id bool, n_tokens uint32              13 bytes each
    block sizes size of each block in bytes                             uint32 each
    checksum    CRC-32 of all the above                                 uint32
    payload     ``range_coder`` blocks, each with its own checksum
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import task_files
from hoopline.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    release_memory,
    iter_slices,
)
from hoopline.llm.frames import map_batches, sanitized_text
from hoopline.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from hoopline.llm.tokenizing import TextEncoder
from hoopline.operators.skew import Slices

_HEADER_FORMAT = "<4sIIII"
_MAGIC, _VERSION = b"HTOK", 2
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "file string, part int, offset long, bytes long, n_documents long, n_tokens long"
)


def pack_segment(documents: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    """Serialize a document table and its concatenated token ids into a segment."""
    blocks = encode_blocks(ids, vocab_size)
    metadata = (
        struct.pack(
            _HEADER_FORMAT, _MAGIC, _VERSION, vocab_size, len(documents), len(blocks)
        )
        + documents.tobytes()
        + np.array([len(block) for block in blocks], "<u4").tobytes()
    )
    return b"".join([metadata, zlib.crc32(metadata).to_bytes(4, "little"), *blocks])


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a segment into its document table and token ids.

    Raises ``CorruptBlockError`` if any byte is corrupted.
    """
    magic, version, vocab_size, num_docs, num_blocks = struct.unpack_from(
        _HEADER_FORMAT, data
    )
    docs_offset = struct.calcsize(_HEADER_FORMAT)
    sizes_offset = docs_offset + num_docs * _DOCUMENT_DTYPE.itemsize
    crc_offset = sizes_offset + 4 * num_blocks
    checksum = zlib.crc32(data[:crc_offset]).to_bytes(4, "little")
    if (magic, version, data[crc_offset : crc_offset + 4]) != (
        _MAGIC,
        _VERSION,
        checksum,
    ):
        raise CorruptBlockError("Not an intact token segment of a known version")
    documents = np.frombuffer(data, _DOCUMENT_DTYPE, num_docs, docs_offset)
    bounds = (
        crc_offset
        + 4
        + lengths_to_offsets(np.frombuffer(data, "<u4", num_blocks, sizes_offset))
    )
    blocks = [data[start:stop] for start, stop in pairwise(bounds.tolist())]
    return documents, decode_blocks(
        blocks, int(documents["n_tokens"].sum()), vocab_size
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_file: int = 200_000,
    segment_ids: int = 12_000_000,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must be an absolute path or URI on shared storage with no existing manifest. The
    documents are shuffled once, to range-partition them by ``doc_id``. A segment is flushed soon
    after it reaches ``segment_ids`` tokens, which bounds task memory.

    Null or empty text is written as just ``end_id``. Null ``doc_id`` values sort last. Rows with a
    duplicate ``doc_id`` are all written, ordered deterministically by text hash. Other columns are
    ignored, and empty input produces no token files.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_files = max(parallelism, -(-docs.count() // documents_per_file))
    sort_keys = [F.asc_nulls_last("doc_id"), "tie_break"]
    write_partition = partial(
        _write_file, f"{folder}/data", definition, end_id, segment_ids
    )
    sorted_docs = (
        docs.selectExpr("CAST(doc_id AS BIGINT)", "text", "xxhash64(text) AS tie_break")
        .repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text())
    )
    map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's file location and its ``start`` offset in the token stream."""
    segments = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative = Slices.of(segments, [], ["part", "offset"]).scan(
        segments, running={"end": "n_tokens"}
    )
    return cumulative.selectExpr(*segments.columns, "end - n_tokens AS start")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the total token count of all preceding documents. The checksum is computed over the
    decoded ids as little-endian 32-bit integers.
    """
    segments = read_manifest(spark, folder).select("file", "offset", "bytes", "start")
    num_partitions = max(spark.sparkContext.defaultParallelism, segments.count() // 16)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if with_ids:
        schema += ", ids array<int>"
    read_partition = partial(_read_segments, f"{folder}/data", with_ids)
    return map_batches(segments.repartition(num_partitions), read_partition, schema)


def _write_file(
    folder: str,
    definition: str,
    end_id: int,
    segment_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first := next(batches, None)) is None:
        return
    # Spark already runs one task per core, so tokenizer threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(definition)
    file_name = task_files.unique_file_name(".tok")
    manifest_rows = []
    partition_id = np.int32(TaskContext.get().partitionId())
    with task_files.create(folder, file_name) as file:
        for data, counts in _encode_segments(
            chain([first], batches), encoder, end_id, segment_ids
        ):
            location = {
                "file": file_name,
                "part": partition_id,
                "offset": file.tell(),
                "bytes": file.write(data),
            }
            manifest_rows.append(location | counts)
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    segment_ids: int,
) -> Iterator[tuple[bytes, dict[str, int]]]:
    """Yield each serialized segment with its document and token counts for the manifest."""
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size)
    doc_tables = []
    id_arrays = []

    def flush_segment() -> tuple[bytes, dict[str, int]]:
        documents = np.concatenate(doc_tables)
        ids = np.concatenate(id_arrays)
        doc_tables.clear()
        id_arrays.clear()
        # Tokenization and range coding use different memory pools, so release memory between them.
        release_memory()
        data = pack_segment(documents, ids, vocab_size)
        release_memory()
        return data, {"n_documents": len(documents), "n_tokens": len(ids)}

    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], segment_ids)
    )
    for batch in chunks:
        ids, offsets = from_list_array(encoder.encode(batch["text"]))
        doc_table = np.empty(len(batch), _DOCUMENT_DTYPE)
        doc_table["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        doc_table["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        doc_table["n_tokens"] = np.diff(offsets) + 1
        doc_tables.append(doc_table)
        id_arrays.append(np.insert(ids.astype(id_dtype), offsets[1:], end_id))
        if sum(map(len, id_arrays)) >= segment_ids:
            yield flush_segment()
    if doc_tables:
        yield flush_segment()


def _read_segments(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_seekable(folder, segment["file"]) as file:
            documents, ids = unpack_segment(
                file.read_at(segment["bytes"], segment["offset"])
            )
        offsets = lengths_to_offsets(documents["n_tokens"])
        ids_per_doc = (ids[start:stop] for start, stop in pairwise(offsets.tolist()))
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(token_ids.astype("<u4")) for token_ids in ids_per_doc
            ],
        }
        if with_ids:
            columns["ids"] = to_list_array(ids.astype(np.int32), offsets)
        yield pa.record_batch(columns)
