"""Removes substrings that also occur in a document with a lower id, using seed-and-extend matching.

1. Winnowing selects an anchor for every window of ``min_words`` words: the n-gram of ``anchor_words`` words
   with the lowest hash. Identical windows have identical anchors, and only about one n-gram in five is one.
2. Documents are joined on anchors. For each shared anchor, a document is paired with one partner, an earlier
   document containing it, so the seed count is linear rather than quadratic in the copies of a passage.
3. Each seed is extended in both directions against the partner's text. Maximal repeats of at least
   ``min_words`` words are kept.
4. A partner may share only the anchor while a third document contains the full window. Windows with a shared
   anchor that no repeat covers are therefore joined again as full-length seeds, so no duplicate is missed.

Step 3 compares bytes directly; step 4 compares 64-bit hashes. The texts are shuffled once, by id.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema, utf8
from tastemill.llm.texts import (
    Words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    hash_ngrams,
    slice_batches,
)

MIN_WORDS = 13
ANCHOR_WORDS = 5

# Seeds on the same alignment diagonal and in the same EXCERPT_BYTES bucket share one excerpt of the partner.
# It is padded by BYTES_PER_WORD per context word; step 4 completes repeats that overrun it due to longer words.
EXCERPT_BYTES = 4096
BYTES_PER_WORD = 12

# Number of occurrences a task buffers for map-side pairing before the shuffle.
SIGHTINGS_AT_ONCE = 1 << 21

OCCURRENCE_SCHEMA = "key long, doc_id long, at int, partner long, partner_at int"
MATCH_SCHEMA = f"{OCCURRENCE_SCHEMA}, n_words int"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<first_word: long, end_word: long>>, text binary"

WHITESPACE_TO_SPACE = np.frombuffer(bytes.maketrans(b"\t\n\v\f\r", b"     "), np.uint8)


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and are not normalized. Windows are matched against the original
    input, and passages repeated only within one document are kept. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``repeats`` as half-open word ranges, and the remaining ``text``.

    Null texts are treated as empty. Rows are deduplicated by id, keeping the greatest text in byte order.
    Rows with a null id cannot be ordered, so nothing is removed from them. Other columns are not read,
    and empty input produces empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    matcher = _Matcher(min_words, anchor_words)
    # Pad both ends with a space so that the first and last words have boundaries that can match.
    padded = documents.select(
        F.col("doc_id").cast("long"),
        F.concat(F.lit(b" "), utf8(), F.lit(b" ")).alias("text"),
    )
    texts = (
        padded.filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    seeds = _find_partners(texts.mapInArrow(matcher.anchor, OCCURRENCE_SCHEMA))
    aligned = _fetch_excerpts(seeds, texts, matcher).join(texts, "doc_id")
    matches = _find_partners(aligned.mapInArrow(matcher.extend, MATCH_SCHEMA)).filter(
        "partner < doc_id"
    )
    repeats = matches.groupBy("doc_id").agg(
        F.collect_list(F.array("at", "n_words")).alias("repeats")
    )

    # Keep the texts on the right of the union: on the left they would be planned differently and shuffled again.
    annotated = padded.filter("doc_id is null").unionByName(
        texts.join(repeats, "doc_id", "left"), allowMissingColumns=True
    )
    return annotated.mapInArrow(matcher.cut, RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _find_partners(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences of keys shared by multiple documents and assign partners. The earliest is its own partner.

    After :func:`_pair_within_partition`, even a hot key appears at most once per chunk of each task.
    """
    key_window = Window.partitionBy("key").orderBy("doc_id")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partner_columns = {
        "is_shared": F.col("partner").isNotNull()
        | (F.count("*").over(full_window) > 1),
        "partner": F.coalesce(
            F.first("partner").over(full_window), F.first("doc_id").over(full_window)
        ),
        "partner_at": F.coalesce(
            F.first("partner_at").over(full_window), F.first("at").over(full_window)
        ),
    }
    return (
        occurrences.withColumns(partner_columns)
        .filter("is_shared")
        .drop("key", "is_shared")
    )


def _fetch_excerpts(
    seeds: DataFrame, texts: DataFrame, matcher: "_Matcher"
) -> DataFrame:
    """Return each document's seed groups as ``stretches``, each with a partner excerpt aligned at ``start``."""
    left_pad = BYTES_PER_WORD * (matcher.min_words - matcher.anchor_words) + 1
    right_pad = BYTES_PER_WORD * matcher.min_words
    # A document's seeds are spread across all partitions, so map-side aggregation would not help.
    diagonal = ["doc_id", "partner", F.expr("partner_at - at").alias("shift")]
    seed_groups = (
        seeds.repartition("doc_id")
        .groupBy(*diagonal, F.floor(F.col("at") / EXCERPT_BYTES))
        .agg(
            F.collect_list("at").alias("seeds"),
            F.greatest(F.min("partner_at") - left_pad, F.lit(0)).alias("low"),
            (F.max("partner_at") + right_pad).alias("high"),
        )
    )
    size = F.when(
        F.col("partner") < F.col("doc_id"), F.col("high") - F.col("low")
    ).otherwise(0)
    group_struct = F.struct(
        "partner",
        "seeds",
        (F.col("low") - F.col("shift")).alias("start"),
        F.substring("partner_text", F.col("low") + 1, size).alias("excerpt"),
    )
    excerpts = seed_groups.join(
        texts.toDF("partner", "partner_text"), "partner"
    ).select("doc_id", group_struct.alias("one"))
    # Repartition before grouping so that excerpts are extracted before any row is buffered with its full text.
    return (
        excerpts.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("one").alias("stretches"))
    )


class _Occurrences(NamedTuple):
    """Parallel arrays of anchor or window hashes, their document ids and their offsets within the document."""

    key: np.ndarray
    doc_id: np.ndarray
    at: np.ndarray


def _pair_within_partition(parts: Iterable[_Occurrences]) -> Iterator[list]:
    """Assign partners map-side to occurrences whose key appears in an earlier document of the same chunk.

    These occurrences get a salted key, so only the earliest is matched against other partitions. Duplicate
    occurrences of a key within a document are dropped. Yields the columns of ``OCCURRENCE_SCHEMA``.
    """
    for chunk in _chunk_occurrences(parts):
        order = np.lexsort((chunk.doc_id, chunk.key))
        order = order[
            _mark_run_starts(chunk.key[order]) | _mark_run_starts(chunk.doc_id[order])
        ]
        keys, doc_ids, offsets = (column[order] for column in chunk)
        is_first = _mark_run_starts(keys)
        first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_singleton = is_first & np.append(is_first[1:], True)
        shuffle_keys = np.where(is_first, keys, _salt_keys(keys, doc_ids)).view(
            np.int64
        )
        # Restore text order, which compresses better in the shuffle.
        text_order = np.argsort(order)
        partners = (
            pa.array(column[first_idx[text_order]], mask=is_singleton[text_order])
            for column in (doc_ids, offsets)
        )
        yield [
            shuffle_keys[text_order],
            doc_ids[text_order],
            offsets[text_order],
            *partners,
        ]


def _chunk_occurrences(parts: Iterable[_Occurrences]) -> Iterator[_Occurrences]:
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part.key)
        if n_buffered >= SIGHTINGS_AT_ONCE:
            yield _Occurrences(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _Occurrences(*map(np.concatenate, zip(*buffer, strict=True)))


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.diff(values, prepend=~values[:1]) != 0


def _salt_keys(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64) + mix64(doc_ids.view(np.uint64)))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class _Matcher:
    """The three text-processing steps, each implemented as a ``mapInArrow`` function."""

    def __init__(self, min_words: int, anchor_words: int):
        self.min_words = min_words
        self.anchor_words = anchor_words
        self.sightings, self.matches, self.result = map(
            arrow_schema, (OCCURRENCE_SCHEMA, MATCH_SCHEMA, RESULT_SCHEMA)
        )

    def anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's anchors with their byte offsets."""

        def extract_anchors(batch: pa.RecordBatch) -> _Occurrences:
            words = Words(batch["text"].to_pylist())
            text_idx = words.owners()
            ngram_hashes = mix64(hash_ngrams(words.hashes(), self.anchor_words))
            _, anchors = self._winnow(text_idx, ngram_hashes)
            anchors = anchors[_mark_run_starts(anchors)]
            offsets = words.starts[anchors] - words.text_starts[text_idx[anchors]]
            return _Occurrences(
                ngram_hashes[anchors],
                batch["doc_id"].to_numpy()[text_idx[anchors]],
                offsets.astype(np.int32),
            )

        for columns in _pair_within_partition(
            map(extract_anchors, slice_batches(batches))
        ):
            yield pa.record_batch(columns, schema=self.sightings)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the maximal repeats and the still unmatched windows, with their word offsets."""
        repeats = []

        def extend_batch(batch: pa.RecordBatch) -> _Occurrences:
            words = Words(batch["text"].to_pylist())
            text_idx = words.owners()
            word_hashes = words.hashes()
            doc_ids = batch["doc_id"].to_numpy()
            seeds, partners, starts, ends = _extend_seeds(words, batch["stretches"])
            partners, starts, ends = np.unique(
                np.stack([partners, starts, ends])[:, ends - starts >= self.min_words],
                axis=1,
            )
            match_doc_ids = doc_ids[text_idx[starts]]
            offsets = starts - words.first[text_idx[starts]]
            keys = _salt_keys(offsets, match_doc_ids).view(np.int64)
            columns = [
                keys,
                match_doc_ids,
                offsets,
                partners,
                pa.nulls(len(offsets)),
                ends - starts,
            ]
            repeats.append(pa.record_batch(columns, schema=self.matches))

            ngram_hashes = mix64(hash_ngrams(word_hashes, self.anchor_words))
            windows, anchors = self._winnow(text_idx, ngram_hashes)
            is_shared = pc.is_in(
                ngram_hashes[anchors], pa.array(ngram_hashes[seeds])
            ).to_numpy(zero_copy_only=False)
            windows = windows[
                is_shared
                & ~_coverage_mask(starts, ends - self.min_words + 1, len(words))[
                    windows
                ]
            ]
            offsets = (windows - words.first[text_idx[windows]]).astype(np.int32)
            return _Occurrences(
                hash_ngrams(word_hashes, self.min_words)[windows],
                doc_ids[text_idx[windows]],
                offsets,
            )

        for columns in _pair_within_partition(
            map(extend_batch, slice_batches(batches))
        ):
            yield pa.record_batch(
                [*columns, np.full(len(columns[0]), self.min_words)],
                schema=self.matches,
            )
        yield from repeats

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the repeated spans from each text."""
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            results = [
                (
                    self._cut_one(text, np.array(repeats))
                    if repeats
                    else (0, [], text[1:-1])
                )
                for text, repeats in zip(
                    texts, batch["repeats"].to_pylist(), strict=True
                )
            ]
            columns = [
                batch["doc_id"],
                Words(texts).counts,
                *zip(*results, strict=True),
            ]
            yield pa.record_batch(columns, schema=self.result)

    def _winnow(
        self, text_idx: np.ndarray, ngram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each window and of its anchor, skipping windows that span texts."""
        n_windows = max(len(text_idx) - self.min_words + 1, 0)
        hash_and_index = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_min = hash_and_index[:n_windows].copy()
        for offset in range(1, self.min_words - self.anchor_words + 1):
            np.minimum(
                window_min, hash_and_index[offset : offset + n_windows], out=window_min
            )
        windows = np.flatnonzero(text_idx[:n_windows] == text_idx[self.min_words - 1 :])
        return windows, (window_min[windows] & 0xFFFFFFFF).view(np.int64)

    def _cut_one(
        self, text: bytes, repeats: np.ndarray
    ) -> tuple[int, list[tuple], bytes]:
        """Remove every occurrence of the repeated windows from one text, including occurrences without a seed."""
        words = Words([text])
        window_hashes = hash_ngrams(words.hashes(), self.min_words)
        offsets, n_words = repeats.T
        repeated_hashes = window_hashes[
            _coverage_mask(
                offsets, offsets + n_words - self.min_words + 1, len(window_hashes)
            )
        ]
        window_starts = np.flatnonzero(np.isin(window_hashes, repeated_hashes))
        is_removed_word = _coverage_mask(
            window_starts, window_starts + self.min_words, len(words)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_removed_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_removed_byte = _coverage_mask(
            words.starts[starts], words.ends[ends - 1], len(words.bytes)
        )
        unpadded = slice(words.text_starts[0] + 1, words.text_starts[0] + len(text) - 1)
        spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
        return (
            int(is_removed_word.sum()),
            spans,
            words.bytes[unpadded][~is_removed_byte[unpadded]].tobytes(),
        )


def _extend_seeds(
    words: Words, seed_groups: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extend each seed in both directions up to the first mismatching byte.

    Returns each seed's word index, its partner, and the start and exclusive end of the fully matched words.
    """
    partners, seed_lists, starts, excerpts = map(
        seed_groups.flatten().field, ("partner", "seeds", "start", "excerpt")
    )
    group_text_idx = np.repeat(np.arange(len(seed_groups)), seed_groups.value_lengths())
    aligned_starts = words.text_starts[group_text_idx] + starts.to_numpy()
    sizes = pc.binary_length(excerpts).to_numpy()
    offsets = sizes_to_offsets(sizes)
    partner_bytes = np.frombuffer(b"".join(excerpts.to_pylist()), np.uint8)
    doc_bytes = words.bytes.take(concat_ranges(aligned_starts, sizes), mode="clip")
    mismatches = np.r_[
        -1,
        np.flatnonzero(
            WHITESPACE_TO_SPACE[partner_bytes] != WHITESPACE_TO_SPACE[doc_bytes]
        ),
        len(partner_bytes),
    ]

    group_idx = np.repeat(np.arange(len(seed_lists)), seed_lists.value_lengths())
    text_idx = group_text_idx[group_idx]
    shift = aligned_starts[group_idx] - offsets[group_idx]
    seeds = words.text_starts[text_idx] + seed_lists.flatten().to_numpy()
    next_mismatch = np.searchsorted(mismatches[:-1], seeds - shift)
    left = np.maximum(mismatches[next_mismatch - 1] + 1, offsets[group_idx]) + shift
    right = np.minimum(mismatches[next_mismatch], offsets[group_idx + 1]) + shift
    first_word = np.maximum(
        np.searchsorted(words.starts, left, side="right"), words.first[text_idx]
    )
    end_word = np.minimum(np.searchsorted(words.ends, right), words.first[text_idx + 1])
    return (
        np.searchsorted(words.starts, seeds),
        partners.to_numpy()[group_idx],
        first_word,
        end_word,
    )
