"""Check that the automaton flags exactly the same words as brute-force n-gram matching."""

import random

import pytest

from tastemill.llm import jobs
from tastemill.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    mark_contamination,
)
from tastemill.runtime import create_local_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "automaton_bytes", [AUTOMATON_BYTES, 4000], ids=["one pass", "several passes"]
)
def test_mark_contamination_matches_brute_force_on_edge_cases(spark, automaton_bytes):
    rng = random.Random(2)
    passages = [corpus.prose(rng, n_words, 7) for n_words in (9, 10, 11, 30, 60)]
    items = [
        *enumerate(passages, 8),
        (8, passages[0]),
        (2, passages[4][40:]),
        (None, "two words"),
        (3, "LA la"),
    ]
    items += [
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, "école"),
        (20, "漢字だけの文章には空白がない。"),
    ]
    injected_texts = [
        *passages,
        f"x{passages[1]}",
        passages[1].rsplit(" ", 1)[0],
        f"🎵 {passages[3].upper().replace(' ', ' -- ')} and {passages[4][:200]}",
        f"{corpus.prose(rng, 30_000)} {passages[2]}",
    ]
    rows = (
        corpus.generate_edge_case_documents()
        + [(None, text) for text in injected_texts] * 2
    )
    benchmark = create_local_dataframe(spark, items, ITEMS_SCHEMA)

    marked_df = mark_contamination(
        corpus.create_documents_df(spark, rows),
        benchmark,
        automaton_bytes=automaton_bytes,
    )

    actual = collect_rows(
        marked_df.select(
            "doc_id",
            "contamination.n_words",
            "contamination.n_hit",
            "contamination.item_ids",
        )
    )
    expected = brute_force.benchmark_overlap([text for _, text in rows], items)
    assert_same_rows(
        actual,
        [(doc_id, *stats) for (doc_id, _), stats in zip(rows, expected, strict=True)],
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "🎵 Quiz:  WHAT is,\nthe capital?? Héllo... it's «Lyon» - no, Paris!"
    benchmark = create_local_dataframe(
        spark,
        [("q", "What is the capital?", "Paris")],
        "item_id string, ask string, say string",
    )

    marked_df = mark_contamination(
        corpus.create_documents_df(spark, [(1, text)]),
        benchmark,
        ("ask", "say"),
        window=3,
    )

    spans = marked_df.first().contamination.spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT is,\nthe capital",
        "Paris",
    ]
    assert [(span.first_word, span.end_word) for span in spans] == [(2, 6), (11, 12)]


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    documents = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [(1, "a secret"), (2, "clean"), (3, None)])
    )

    clean_df = drop_contaminated(
        documents, create_local_dataframe(spark, [(1, "Secret")], ITEMS_SCHEMA)
    )

    assert clean_df.columns == documents.columns
    assert sorted(collect_rows(clean_df.select("doc_id"))) == [(2,), (3,)]
    corpus.assert_columns_preserved(clean_df)
    assert (
        drop_contaminated(
            documents, create_local_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 3
    )


def test_job_matches_brute_force(spark, medium_dir):
    doc_ids, texts = zip(
        *corpus.read(medium_dir, "documents", "doc_id", "text"), strict=True
    )
    overlaps = brute_force.benchmark_overlap(
        texts, corpus.read(medium_dir, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(doc_ids, overlaps, strict=True)
    ]

    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(jobs.find_benchmark_overlap(spark, medium_dir)), expected
    )
