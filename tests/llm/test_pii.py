"""Test PII spans against a plain regex reference implementation. All addresses and numbers are fictitious."""

import random
import re

from pyspark.sql import functions as F

from tastemill.llm import jobs
from tastemill.llm.pii import (
    BASE_KINDS,
    format_spans,
    mark_personal_data,
    redact_personal_data,
)
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, collect_rows

CARD_NUMBER = "4111111111111111"
REDACTIONS = {
    "🎵é write to a.b+c@mail.example.org.": "🎵é write to [EMAIL].",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "root@localhost": "root@localhost",
    "10.0.0.255 10.0.0.256 0000010.1.1.1.7": "[IP] 10.0.0.256 [IP].7",
    "me@10.0.0.1!": "[EMAIL]!",
    "4111 1111-1111 1111, not 4111111111111112": "[CARD], not 4111111111111112",
    f"order {CARD_NUMBER}": "order [CARD]",
    f"{CARD_NUMBER} {CARD_NUMBER}": "[PAN] [PAN]",
    f"invoice 12 {CARD_NUMBER}": f"invoice 12 {CARD_NUMBER}",
    f"+1 (202) 555-0143 {CARD_NUMBER}": "[TEL] [PAN]",
    "+49 30.1234-567 or +1 234 567": "[PHONE] or +1 234 567",
    "GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433": "[IBAN] or GB82WEST12345698765433",
    "BE68 5390 0754 7034 BIC": "[IBAN] BIC",
    "Call 202-555-0143": "Call [TEL]",
    "Recall 202-555-0143": "Recall 202-555-0143",
    "078-05-1120 is my SSN": "[SSN] is my SSN",
    "SSN 666-05-1120": "SSN 666-05-1120",
    f"SSN {'is far away ' * 5}078-05-1120": f"SSN {'is far away ' * 5}078-05-1120",
    "In 1999, 3.5% of 1,000 said so.": "In 1999, 3.5% of 1,000 said so.",
    "": "",
    None: None,
}


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_redacts_expected_spans_and_preserves_rows_and_columns(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, list(enumerate(REDACTIONS)) * 2)
    )

    redacted_df = redact_personal_data(documents_df)

    assert redacted_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(redacted_df.select("doc_id", "text")),
        list(enumerate(REDACTIONS.values())) * 2,
    )
    corpus.assert_columns_preserved(redacted_df)
    corpus.assert_columns_preserved(
        mark_personal_data(documents_df), replaced=["spans"]
    )


def test_context_keywords_adjust_score(spark):
    texts = ["1.2.3.4", "server 1.2.3.4", "Version 1.2.3.4", "mail: a@b.cd"]
    scores_df = mark_personal_data(
        corpus.create_documents_df(spark, enumerate(texts))
    ).select("doc_id", "spans.score")
    assert sorted(collect_rows(scores_df)) == [
        (0, [70]),
        (1, [100]),
        (2, [50]),
        (3, [100]),
    ]


def test_base_spans_match_brute_force_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"0125 .-@+()_a\né🎵",
        "255",
        "256",
        "1.2",
        "b.cd",
        "0000",
        "+49 ",
        "1.2.3.4",
        "x@y.z",
        CARD_NUMBER,
        "order ",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)),
    ]

    annotated_df = mark_personal_data(
        corpus.create_documents_df(spark, [(None, text) for text in texts])
    )

    expected = {text: brute_force.find_base_pii_spans(text) for text in texts}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == set(
        BASE_KINDS
    )
    actual = dict(
        collect_rows(
            annotated_df.select("text", format_spans(F.col("spans"), BASE_KINDS))
        )
    )
    assert actual == {text: listed(spans) for text, spans in expected.items()}


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "+1" + " " * 300_000,
        "999." * 20_000,
    ]
    texts = [f"{run} end@of.text" for run in runs] + [
        "a@b" + ".c" * 150_000,
        "é 1.2.3.4," * 5000,
    ]

    redacted_df = redact_personal_data(
        corpus.create_documents_df(spark, enumerate(texts))
    )

    expected = [f"{run} [EMAIL]" for run in runs] + ["[EMAIL]", "é [IP]," * 5000]
    assert [
        text == expected_text
        for (_, text), expected_text in zip(sorted(collect_rows(redacted_df)), expected)
    ] == [True] * len(texts)


def test_job_matches_brute_force_without_python_udfs_or_hash_partitioning(
    spark, medium_dir, capsys
):
    expected = []
    for doc_id, text in corpus.read(medium_dir, "documents", "doc_id", "text"):
        spans = brute_force.find_base_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append((doc_id, *counts, brute_force.sha256(listed(spans))))

    result_df = jobs.find_personal_data(spark, medium_dir)

    assert_same_rows(collect_rows(result_df.drop("spans")), expected)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", capsys.readouterr().out
    )
