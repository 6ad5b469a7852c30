"""Test that seed-and-extend deduplication removes the same words as a brute-force sliding window search."""

import random

import pyarrow as pa
import pytest

from tastemill.llm import jobs, substrings
from tastemill.llm.substrings import remove_repeats
from tastemill.llm.texts import Words
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, configured, collect_rows

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def assert_equals_brute_force(spark, rows, min_words=13, anchor_words=5):
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows)
    )
    with configured(spark, LARGE_DATA_CONF):
        cleaned_rows = remove_repeats(documents_df, min_words, anchor_words).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.words(row.text))
        for row in cleaned_rows
    ]
    assert any(0 < row.n_removed < row.n_words for row in cleaned_rows)
    assert_same_rows(actual, brute_force.deduplicate_substrings(rows, min_words))


def test_removes_expected_duplicate_substrings(spark):
    rows = [
        (1, "a b c d e f, x y z x y z"),
        (2, "new\n\ta  b\nc d E f, x y"),
        (3, "c d E f, and b c d"),
        (3, "c d E f, and b c d"),
        (3, "an earlier text in byte order"),
        (None, "a b c"),
        (None, "a b c"),
        (4, None),
    ]

    cleaned_rows = remove_repeats(
        corpus.create_documents_df(spark, rows), min_words=3, anchor_words=2
    ).collect()

    assert_same_rows(
        cleaned_rows,
        [
            (1, 12, 0, [], "a b c d e f, x y z x y z"),
            (2, 9, 7, [(1, 5), (6, 9)], "new\n\t E "),
            (3, 8, 7, [(0, 4), (5, 8)], " and "),
            (None, 3, 0, [], "a b c"),
            (None, 3, 0, [], "a b c"),
            (4, 0, 0, [], ""),
        ],
    )


def test_seed_extends_in_both_directions_by_whole_words():
    text = b" xone two\nthree four five sixes "
    excerpt = b"yone two three four five six "
    candidate = {
        "partner": 7,
        "seeds": [text.index(b"three")],
        "start": 1,
        "excerpt": excerpt,
    }

    matches = substrings._extend_seeds(Words([text]), pa.array([[candidate]]))

    assert [column.tolist() for column in matches] == [[2], [7], [1], [5]]


def test_edge_cases_and_overlapping_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SIGHTINGS_AT_ONCE", 500)
    rng = random.Random(1)
    rows = corpus.generate_edge_case_documents()
    frequent_passage = brute_force.words(corpus.prose(rng, 20))
    long_words = [letter * 40 for letter in "abcdefghijklmnop"]
    for doc_id in rng.sample(range(300, 900), 150):
        words = rng.choice([[], frequent_passage, long_words])
        for _, text in rng.choices(rows, k=4):
            source_words = brute_force.words(text)
            start = rng.randint(0, len(source_words))
            words = (
                source_words[start : start + rng.choice([5, 12, 13, 14, 30, 900])]
                + words
            )
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choices([" ", "\n", " \t "], [30, 2, 1])[0]
                    for word in words
                ),
            )
        )

    assert_equals_brute_force(
        spark, [*rows, (1000, max((text or "" for _, text in rows), key=len))]
    )


@pytest.mark.parametrize(
    ("vocabulary", "min_words", "anchor_words"), [(2, 13, 5), (9, 4, 1), (9, 4, 4)]
)
def test_handles_small_vocabulary_with_mostly_anchor_only_matches(
    spark, vocabulary, min_words, anchor_words
):
    rng = random.Random(2)
    words = ["a", "ab", "b", "ba", "A", "é", "abcdefgh", "abcdefghi", "."][:vocabulary]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    assert_equals_brute_force(spark, rows, min_words, anchor_words)


def test_job_matches_brute_force_and_shuffles_text_once(spark, medium_dir, capsys):
    documents = corpus.read(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:3], brute_force.sha256(" ".join(row[3])))
        for row in brute_force.deduplicate_substrings(documents)
    ]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = jobs.remove_repeated_passages(spark, medium_dir)
        assert_same_rows(result_df.collect(), expected)

    result_df.explain()
    assert (
        capsys.readouterr().out.split("Initial Plan")[0].count("partial_max(text") == 1
    )
