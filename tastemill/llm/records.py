"""Stores token ids as length-delimited binary records, with an offset index for random access.

All numbers are little-endian. A ``.records`` file is a sequence of records, one per document::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
    payload: int64 doc_id | uint8 1 if it has a doc_id | uint8 bytes per id, 2 or 4 | token ids

Its ``.index`` file has three uint64 per record: byte offset, size, and the number of preceding tokens in
that file. The Parquet table ``manifest`` lists the shards in order and is written last. Each task attempt
writes to a unique file name, so orphaned files from a lost executor are never listed or read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema, utf8
from tastemill.llm.texts import sizes_to_offsets
from tastemill.llm.tokens import Encoder
from tastemill.runtime import (
    resolve_hadoop_path,
    create_local_dataframe,
    get_task_count,
)

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
PAYLOAD_HEADER_FORMAT = "<q?B"
INDEX_ENTRY = np.dtype([("offset", "<u8"), ("size", "<u8"), ("start", "<u8")])

# Standard CRC masking constant, added to the rotated checksum so that data can safely embed checksums.
MASK_DELTA = 0xA282EAD8

READ_BYTES = 4 << 20

SHARD_SCHEMA = "shard int, name string, n_records long, n_tokens long"
MANIFEST_SCHEMA = f"{SHARD_SCHEMA}, start long"
ENTRY_SCHEMA = "name string, offset long, size long, start long"
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a record or an index fails an integrity check."""


def write_records(documents: DataFrame, encoder: Encoder, output_dir: str) -> None:
    """Tokenize each row's ``text`` and write the token ids to a new ``output_dir``, sorted by ascending ``doc_id``.

    A null or empty text produces a record with only the end token. Null ``doc_id`` values sort first. Rows
    with duplicate ids are all written, with ties broken by a hash of the text. Other columns are not read.
    Empty input produces an empty manifest. If the directory already has a manifest, it is left unchanged
    and :class:`FileExistsError` is raised.
    """
    spark = documents.sparkSession
    location = _qualify_path(spark, output_dir)
    id_dtype = np.dtype("<u2" if encoder.largest_id < 1 << 16 else "<u4")
    schema = arrow_schema(SHARD_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder.encode(batches)
        if (first_batch := next(encoded, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        file_system, path = _resolve_file_system(location)
        n_records = n_tokens = 0
        with (
            file_system.open_output_stream(
                f"{path}/{shard_name}.records"
            ) as records_file,
            file_system.open_output_stream(f"{path}/{shard_name}.index") as index_file,
        ):
            for batch, ids, offsets in chain([first_batch], encoded):
                sequences = np.split(ids.astype(id_dtype), offsets[1:-1])
                framed = list(
                    map(frame, map(serialize, batch["doc_id"].to_pylist(), sequences))
                )
                sizes = np.fromiter(map(len, framed), np.int64)
                entries = [
                    records_file.tell() + sizes_to_offsets(sizes)[:-1],
                    sizes,
                    n_tokens + offsets[:-1],
                ]
                index_file.write(
                    np.rec.fromarrays(entries, dtype=INDEX_ENTRY).tobytes()
                )
                records_file.write(b"".join(framed))
                n_records += len(batch)
                n_tokens += len(ids)
        yield pa.record_batch(
            [[shard_id], [shard_name], [n_records], [n_tokens]], schema=schema
        )

    file_system, path = _resolve_file_system(location)
    if file_system.get_file_info(f"{path}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{output_dir} already holds records")
    file_system.create_dir(path)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.hash(utf8()).alias("tie"), utf8().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = sorted(sorted_texts.mapInArrow(write_shard, SHARD_SCHEMA).collect())
    token_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = [
        (*shard, start) for shard, start in zip(shards, token_offsets, strict=False)
    ]
    create_local_dataframe(spark, manifest, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{location}/manifest"
    )


def read_records(
    spark: SparkSession, input_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records using the index, in file order or in a random order seeded by ``shuffle_seed``.

    Returns ``doc_id``, ``start`` (the record's global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. Only index entries are shuffled, never token ids. A corrupt or
    truncated file raises :class:`CorruptRecordError`.
    """
    location = _qualify_path(spark, input_dir)
    read_entries = partial(_read_index_entries, location, arrow_schema(ENTRY_SCHEMA))
    fetch = partial(_fetch_records, location, arrow_schema(RECORD_SCHEMA))
    shards = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{location}/manifest")
        .repartitionById(get_task_count(spark), "shard")
    )
    if shuffle_seed is None:
        return shards.mapInArrow(
            lambda batches: fetch(read_entries(batches)), RECORD_SCHEMA
        )
    shuffle_key = F.xxhash64("start", F.lit(shuffle_seed))
    entries = shards.mapInArrow(read_entries, ENTRY_SCHEMA)
    return (
        entries.repartition(get_task_count(spark), shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(fetch, RECORD_SCHEMA)
    )


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, masked by rotating it right 15 bits and adding ``MASK_DELTA``."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    """Wrap ``payload`` in a record with a length prefix and checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unframe(record: bytes) -> bytes:
    """Validate a record's length and both checksums, and return its payload."""
    length = record[:LENGTH_BYTES]
    payload = record[HEADER_BYTES:-CHECKSUM_BYTES]
    if record[LENGTH_BYTES:HEADER_BYTES] != masked_checksum(length) or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise CorruptRecordError(
            "a record's length is damaged, or the record is cut short"
        )
    if record[-CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("a record's payload does not match its checksum")
    return payload


def serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids into a payload."""
    return (
        struct.pack(
            PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )


def deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a payload into its document id and token ids."""
    doc_id, has_id, bytes_per_id = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )


def _read_index_entries(
    location: str, schema: pa.Schema, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the index entries of the given shards, converting each ``start`` to a global token offset."""
    file_system, path = _resolve_file_system(location)
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        with file_system.open_input_file(f"{path}/{shard['name']}.index") as index_file:
            if index_file.size() != shard["n_records"] * INDEX_ENTRY.itemsize:
                raise CorruptRecordError(
                    f"the index of {shard['name']} does not list {shard['n_records']} records"
                )
            while block := index_file.read(INDEX_ENTRY.itemsize << 16):
                entries = np.frombuffer(block, INDEX_ENTRY)
                columns = [
                    entries["offset"],
                    entries["size"],
                    entries["start"] + np.uint64(shard["start"]),
                ]
                yield pa.record_batch(
                    [pa.repeat(shard["name"], len(entries)), *columns], schema=schema
                )


def _fetch_records(
    location: str, schema: pa.Schema, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by the index entries, in chunks of about ``READ_BYTES``."""
    file_system, path = _resolve_file_system(location)
    for batch in entries:
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // READ_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            chunk = batch[start:end]
            doc_ids, sequences = zip(
                *map(deserialize, _read_payloads(file_system, path, chunk)), strict=True
            )
            ids = [sequence.astype("<u4").tobytes() for sequence in sequences]
            yield pa.record_batch(
                [doc_ids, chunk["start"], list(map(len, sequences)), ids], schema=schema
            )


def _read_payloads(
    file_system: fs.FileSystem, path: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the payload for each index entry, coalescing contiguous records in a file into one read."""
    names, offsets, sizes = (
        entries[column].to_numpy(zero_copy_only=False)
        for column in ("name", "offset", "size")
    )
    starts_new_read = (names[1:] != names[:-1]) | (
        offsets[1:] != offsets[:-1] + sizes[:-1]
    )
    for first_entry, end_entry in pairwise(
        [0, *np.flatnonzero(starts_new_read) + 1, len(entries)]
    ):
        bounds = sizes_to_offsets(sizes[first_entry:end_entry]).tolist()
        with file_system.open_input_file(
            f"{path}/{names[first_entry]}.records"
        ) as records_file:
            buffer = records_file.read_at(bounds[-1], offsets[first_entry])
        yield from (unframe(buffer[start:stop]) for start, stop in pairwise(bounds))


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of ``directory``, so that tasks resolve the same file system as Spark."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.makeQualified(path).toString()


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
