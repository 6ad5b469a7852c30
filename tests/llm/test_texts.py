"""Test that the vectorised word functions match pure Python on arbitrary bytes."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm.columns import prefix_scan
from tastemill.llm.texts import Words, slice_bounds
from tastemill.runtime import create_local_dataframe
from tests.support import collect_rows

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\t", b"\r\n", b"\x0b", b"\x00", b"\x0e", b"a", b"abcdefgh", b"\xc3\xa9"]
)
TEXTS = st.lists(st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_builtin_split_and_hash_consistently_without_collisions(texts):
    expected = [word for text in texts for word in text.split()]

    words = Words(texts)

    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_preserve_texts_and_exceed_limit_by_at_most_one_text(texts, max_bytes):
    batches = [
        texts[row_slice]
        for row_slice in slice_bounds(pa.array(texts, pa.binary()), max_bytes)
    ]

    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < max_bytes for batch in batches)


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    df = create_local_dataframe(spark, zip(arrays), "numbers array<int>")

    sums_df = df.select(prefix_scan(F.col("numbers"), lambda left, right: left + right))

    assert collect_rows(sums_df) == [(list(accumulate(array)),) for array in arrays]
