"""Test that sequence packing preserves token IDs, leaves no gaps and uses a near-minimal number of sequences."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import jobs, tokens
from tastemill.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    build_packing_layout,
    pack,
    plan_packing,
)
from tastemill.llm.texts import Words
from tastemill.llm.tokens import Encoder
from tastemill.runtime import create_local_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, collect_rows


def validate_sequence_lengths(placements):
    """Check (sequence, offset, length) placements for gaps and overlaps, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


def assert_valid_packing(rows, documents, capacity):
    assert_same_rows([row[:5] for row in rows], brute_force.pieces(documents, capacity))
    sequence_lengths = validate_sequence_lengths(
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in rows
    )
    assert sequence_lengths == brute_force.packed_sequence_lengths(
        [row[3] for row in rows], capacity
    )
    return sequence_lengths


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case

    runs = plan_packing(Counter(lengths * 3), capacity)

    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for i in range(run.count)
    ]
    assert [length for *_, length in placements] == sorted(lengths * 3, reverse=True)
    assert validate_sequence_lengths(placements) == brute_force.packed_sequence_lengths(
        lengths * 3, capacity
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(1, 10**12 // (100 + length)) for length in range(1, 4097)
    }
    assert len(plan_packing(counts, 4096)) < 10 * 4096


def test_handles_edge_cases_null_ids_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(tokens, "ENCODED_BYTES", 3000)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    rows = corpus.generate_edge_case_documents() + [
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows)
    )

    assert_valid_packing(
        collect_rows(build_packing_layout(documents_df, Encoder(spark), 512)), rows, 512
    )


@settings(max_examples=25, deadline=None)
@given(st.integers())
def test_cached_word_encoding_matches_full_text_encoding(seed):
    rng = random.Random(seed)
    fragments = [
        *"abeTÉéß×Σİ\u0301\u037e'.,!<|1\xa0\u2003漢   \n",
        "'s",
        "the ",
        "of. ",
        "<|endoftext|>",
    ]
    alphabet = [" ", *rng.sample(fragments, 9)]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(20)]
    encoder = tokens._CachedWordEncoder(
        brute_force.tokenizer(tokens.default_tokenizer())
    )

    for batch in (texts[:12], texts[8:]):
        ids, token_counts = encoder.encode(Words([text.encode() for text in batch]))
        expected = [brute_force.token_ids(text)[:-1] for text in batch]
        assert (ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_splits_only_documents_exceeding_capacity(spark):
    documents_df = corpus.create_documents_df(
        spark, [(size, "a " * (size - 1)) for size in (7, 8, 9, 16)]
    )
    lengths = collect_rows(
        split_into_pieces(documents_df, Encoder(spark), 8).select(
            "doc_id", "piece", "length"
        )
    )
    assert sorted(lengths) == [
        (7, 0, 7),
        (8, 0, 8),
        (9, 0, 8),
        (9, 1, 1),
        (16, 0, 8),
        (16, 1, 8),
    ]


def test_sequences_match_ids_from_whitespace_preserving_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = dict(enumerate(corpus.EDGE_CASE_TEXTS[:-1]))
    pieces_df = split_into_pieces(
        corpus.create_documents_df(spark, texts.items()), Encoder(spark, path), 64
    )

    sequences = assemble_sequences(pack(pieces_df, 64)).collect()

    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(texts)
    for sequence in sequences:
        expected_ids = [
            token
            for doc_id in sequence.doc_ids
            for token in brute_force.token_ids(texts[doc_id], path)
        ]
        assert sequence.ids == brute_force.serialize_token_ids(expected_ids)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def create_pieces_df(length):
        return corpus.with_conflicting_columns(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )

    corpus.assert_columns_preserved(
        pack(create_pieces_df(8), 8), replaced=["piece", "length", "offset"]
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack(create_pieces_df(length), 8)


def test_job_uses_near_minimal_sequence_count(spark, medium_dir):
    documents = corpus.read(medium_dir, "documents", "doc_id", "text")

    sequence_lengths = assert_valid_packing(
        collect_rows(jobs.pack_documents(spark, medium_dir)), documents, 4096
    )

    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
