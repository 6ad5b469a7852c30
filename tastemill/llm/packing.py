"""Packs documents into training sequences by pairing large pieces and placing the rest with best-fit decreasing.

A piece's placement depends only on its length. Packing is therefore planned on a histogram of piece lengths,
whose size is bounded by the capacity, and each piece's position is then looked up by its global rank.
The result matches that of a single packer over the whole corpus, regardless of data size or cluster layout.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema, utf8
from tastemill.llm.texts import sizes_to_offsets, concat_ranges
from tastemill.llm.tokens import Encoder
from tastemill.operators.ordering import add_row_number
from tastemill.runtime import materialize

CAPACITY = 4096
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PackingRun(NamedTuple):
    """``count`` equal-length pieces in consecutive sequences, ``per_sequence`` in each, starting at ``offset``."""

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceGroup(NamedTuple):
    """``count`` consecutive sequences that all have room for ``gap`` more tokens."""

    gap: int
    first: int
    count: int


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``text`` and split documents longer than ``capacity`` tokens into full pieces and a remainder.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields one piece containing the end token.
    Every row is encoded, even with a null or duplicate ``doc_id``. Other columns are not read.
    """
    schema = arrow_schema(PIECE_SCHEMA)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode(batches):
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * sizes_to_offsets(lengths)),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            binary_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row_idx),
                    piece_idx,
                    piece_idx * capacity,
                    lengths,
                    binary_ids,
                ],
                schema=schema,
            )

    return documents.select(
        F.col("doc_id").cast("long"), utf8().alias("text")
    ).mapInArrow(split_batches, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows into sequences, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Ties in length are ordered
    by ``doc_id`` and ``piece``, and duplicate rows get separate positions. Other columns are preserved,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input yields empty output.
    """
    nested_df = materialize(pieces.select(F.struct("*").alias("row")))
    length = F.col("row.length")
    length_counts = dict(
        nested_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    ranked_df = add_row_number(
        nested_df, [length.desc(), "row.doc_id", "row.piece"], "rank"
    )
    assigned_df = ranked_df.select(
        "row",
        _locate_piece(plan_packing(length_counts, capacity), F.col("rank")).alias(
            "place"
        ),
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("place.sequence_id"))
        .withField("offset", F.col("place.offset"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def build_packing_layout(
    documents: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Split and pack documents, keeping only the CRC-32 of each piece's token ids to avoid shuffling them."""
    pieces = split_into_pieces(documents, encoder, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from a histogram of piece lengths. Runs are sorted by descending length.

    Each length splits at most two sequence groups, so the capacity alone bounds the plan's size.
    """
    planner = _PackingPlanner(capacity)
    planner.match_large(
        Counter(
            {
                length: count
                for length, count in length_counts.items()
                if 3 * length > capacity
            }
        )
    )
    for length in sorted(length_counts, reverse=True):
        if 3 * length <= capacity:
            planner.best_fit(length, length_counts[length])
    return sorted(planner.runs, key=lambda run: -run.length)


class _PackingPlanner:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[PackingRun] = []
        self.open: list[_SequenceGroup] = []
        self.n_sequences = 0

    def match_large(self, remaining: Counter) -> None:
        """Pair the longest remaining piece with the longest that fits with it. Three large pieces never fit."""
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (remaining[longest] == 1)
            n_fitting = bisect_right(lengths, self.capacity - longest, hi=n_candidates)
            selected_lengths = (
                [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            sequences = self._begin(
                min(
                    remaining[length] // selected_lengths.count(length)
                    for length in selected_lengths
                )
            )
            for length in selected_lengths:
                sequences = self._fill(sequences, length, 1)
                remaining[length] -= sequences.count
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self.open, sequences)

    def best_fit(self, length: int, count: int) -> None:
        """Assign each piece to the smallest gap that fits it, opening a new sequence if there is none."""
        while count:
            idx = bisect_left(self.open, (length,))
            if idx < len(self.open):
                best_group = self.open.pop(idx)
            else:
                best_group = self._begin(max(1, count // (self.capacity // length)))
            per_sequence = min(best_group.gap // length, count)
            n_used = min(best_group.count, count // per_sequence)
            insort(
                self.open,
                self._fill(best_group._replace(count=n_used), length, per_sequence),
            )
            if n_used < best_group.count:
                insort(
                    self.open,
                    _SequenceGroup(
                        best_group.gap,
                        best_group.first + n_used,
                        best_group.count - n_used,
                    ),
                )
            count -= n_used * per_sequence

    def _begin(self, count: int) -> _SequenceGroup:
        self.n_sequences += count
        return _SequenceGroup(self.capacity, self.n_sequences - count, count)

    def _fill(
        self, sequences: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        offset = self.capacity - sequences.gap
        self.runs.append(
            PackingRun(
                length,
                sequences.count * per_sequence,
                sequences.first,
                per_sequence,
                offset,
            )
        )
        return sequences._replace(gap=sequences.gap - length * per_sequence)


def _locate_piece(runs: list[PackingRun], rank: Column) -> Column:
    """Return a piece's sequence id and offset, given its global rank by descending length."""
    plan = PackingRun(
        *np.array(runs, dtype=np.int64).reshape(-1, len(PackingRun._fields)).T
    )
    first_ranks = sizes_to_offsets(plan.count)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_positions(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        sequence_idx, slot = np.divmod(
            ranks.to_numpy() - first_ranks[run_idx], plan.per_sequence[run_idx]
        )
        fields = [
            plan.first_sequence[run_idx] + sequence_idx,
            plan.offset[run_idx] + slot * plan.length[run_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_positions(rank)
