"""Test that token records round-trip exactly in any read order and that corrupt records are rejected."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tastemill.llm import jobs
from tastemill.llm.records import (
    CorruptRecordError,
    frame,
    read_records,
    unframe,
    write_records,
)
from tastemill.llm.tokens import Encoder
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, configured, collect_rows

MULTI_SHARD_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def expected_records(documents):
    encoded = [(doc_id, brute_force.token_ids(text)) for doc_id, text in documents]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, start, len(ids), brute_force.serialize_token_ids(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a multi-shard dataset and return its directory and sorted documents."""
    output_dir = tmp_path_factory.mktemp("records") / "with space"
    rows = corpus.generate_edge_case_documents()
    sorted_rows = [(None, "no id"), *sorted(rows + rows[20:22])]
    with configured(spark, MULTI_SHARD_CONF):
        documents_df = corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, sorted_rows)
        )
        write_records(documents_df, Encoder(spark), str(output_dir))
    return output_dir, sorted_rows


def test_round_trip_ignores_partial_output_from_failed_task(spark, written):
    output_dir, documents = written
    (output_dir / "shard-000001-lost.index").write_bytes(b"half written")
    assert_same_rows(
        collect_rows(read_records(spark, str(output_dir))), expected_records(documents)
    )


def test_files_match_documented_format(written):
    output_dir, documents = written

    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    actual = []
    paths = sorted(output_dir.glob("*.records"))
    for path in paths:
        data, pos = path.read_bytes(), 0
        for offset, size, _ in struct.iter_unpack(
            "<3Q", path.with_suffix(".index").read_bytes()
        ):
            length, length_checksum, doc_id, has_id, width = struct.unpack_from(
                "<QIqBB", data, pos
            )
            *ids, checksum = struct.unpack_from(
                f"<{(length - 10) // 2}HI", data, pos + 22
            )
            assert (offset, size, width) == (pos, length + 16, 2)
            assert (length_checksum, checksum) == (
                compute_masked_crc(data[pos : pos + 8]),
                compute_masked_crc(data[pos + 12 : pos + 12 + length]),
            )
            actual.append((doc_id if has_id else None, ids))
            pos += size
        assert pos == len(data)
    assert len(paths) == 3
    assert actual == [
        (doc_id, brute_force.token_ids(text)) for doc_id, text in documents
    ]


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(spark, written):
    output_dir, documents = written

    first_rows, same_seed_rows, other_seed_rows = (
        collect_rows(read_records(spark, str(output_dir), shuffle_seed=seed))
        for seed in (1, 1, 2)
    )

    assert first_rows == same_seed_rows != other_seed_rows
    assert_same_rows(other_seed_rows, expected_records(documents))


def test_detects_corruption_and_truncation_at_every_offset():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_supports_large_token_ids_and_rejects_overwrites_and_truncated_files(
    spark, tmp_path
):
    documents_df = corpus.create_documents_df(spark, [(1, "")])
    encoder = Encoder(spark, end_id=70_000)
    write_records(documents_df, encoder, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_records(documents_df, encoder, str(tmp_path))
    assert collect_rows(read_records(spark, str(tmp_path))) == [
        (1, 0, 1, brute_force.serialize_token_ids([70_000]))
    ]

    for suffix, expected_error in (
        ("records", "cut short"),
        ("index", "does not list 1 records"),
    ):
        [path] = tmp_path.glob(f"*.{suffix}")
        path.write_bytes(path.read_bytes()[:-1])
        with pytest.raises(PythonException, match=expected_error):
            read_records(spark, str(tmp_path)).collect()


def test_job_matches_brute_force(spark, medium_dir):
    records = expected_records(
        sorted(corpus.read(medium_dir, "documents", "doc_id", "text"))
    )
    expected = [(*record[:3], zlib.crc32(record[3])) for record in records]
    assert_same_rows(
        collect_rows(jobs.write_token_records(spark, medium_dir)), expected
    )
