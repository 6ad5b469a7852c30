"""Test that the quality rules match a pure Python reference implementation and run without Python UDFs."""

import random
import re

from tastemill.llm import jobs
from tastemill.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    filter_by_quality_rules,
)
from tastemill.operators import joins
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, configured, collect_rows

TEXT_SOURCE_SCHEMA = "text string, source string"
STATS_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
VERDICT_COLUMNS = ["kept", "n_removed_lines", "depleted", "clean_text"]


def test_text_stats_match_expected_values(spark):
    unique_words = [f"w{i}" for i in range(50)]
    cases = {
        "a b c\n \n \na b c\na b c \n#é|": (10, 12, 2, 1, 9, True),
        " ".join(unique_words[:49]): (49, 137, 0, 0, 0, True),
        " ".join(unique_words[:25] + ["x"] * 25): (50, 90, 0, 0, 25, False),
        " ".join(unique_words[:24] + ["x"] * 26): (50, 88, 0, 0, 26, True),
        None: (0, 0, 0, 0, 0, True),
    }
    result_df = apply_quality_rules(
        corpus.create_documents_df(
            spark, [(text, "a") for text in cases], TEXT_SOURCE_SCHEMA
        )
    )
    assert {
        text: tuple(stats)
        for text, *stats in collect_rows(result_df.select("text", *STATS_COLUMNS))
    } == cases


def test_removes_boilerplate_lines_only_when_both_thresholds_are_met(spark):
    rng = random.Random(1)

    def generate_site_rows(host, n_with_line, n_without_line):
        lines = [
            f"Copyright {2000 + year}, ALL rights reserved!\n"
            for year in range(n_with_line)
        ] + [""] * n_without_line
        return [(f"{line}2024\n{corpus.prose(rng, 60)}", host) for line in lines]

    rows = (
        generate_site_rows("five", 5, 4)
        + generate_site_rows("four", 4, 0)
        + generate_site_rows("diluted", 5, 5)
        + generate_site_rows(None, 6, 0)
        + generate_site_rows("copies", 1, 0) * 9
    )

    result_df = apply_quality_rules(
        corpus.create_documents_df(spark, rows, TEXT_SOURCE_SCHEMA),
        limits=QualityThresholds(line_share=0.5),
    )

    removed_by_source = dict(
        collect_rows(result_df.groupBy("source").sum("n_removed_lines"))
    )
    assert removed_by_source == {
        "five": 5,
        "four": 0,
        "diluted": 0,
        None: 6,
        "copies": 0,
    }
    assert result_df.where("kept").count() == len(rows)


def test_edge_cases_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    boilerplate = corpus.prose(rng, 70, 35)
    texts = [text for _, text in corpus.generate_edge_case_documents()]
    texts += [
        f"{boilerplate}\n\n{corpus.prose(rng, size)}\n{boilerplate.upper()}"
        for size in range(0, 400, 10)
    ]
    texts += [f"{corpus.prose(rng, size)}\n{boilerplate}" for size in range(40, 100, 2)]
    texts += [" ".join(rng.choices("abcdefg\n", k=size)) for size in range(0, 200, 5)]
    rows = [(text, rng.choice(["a", "A", None])) for text in texts * 2]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(
            apply_quality_rules(
                corpus.create_documents_df(spark, rows, TEXT_SOURCE_SCHEMA)
            ).select(*STATS_COLUMNS, *VERDICT_COLUMNS)
        )

    verdicts = brute_force.quality_verdicts(rows)
    assert {verdict[:3] for verdict in verdicts} >= {
        (True, 2, False),
        (False, 2, True),
        (True, 0, False),
    }
    assert_same_rows(
        actual,
        [
            brute_force.text_stats(text) + verdict
            for (text, _), verdict in zip(rows, verdicts)
        ],
    )


def test_preserves_extra_columns(spark):
    rows = [(corpus.prose(random.Random(3), 60), "a"), ("too short", "a")]
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows, TEXT_SOURCE_SCHEMA)
    )

    filtered_df = filter_by_quality_rules(documents_df)

    assert filtered_df.columns == documents_df.columns
    assert collect_rows(filtered_df.select("text", "source")) == rows[:1]
    corpus.assert_columns_preserved(filtered_df)
    corpus.assert_columns_preserved(
        apply_quality_rules(documents_df), replaced=["n_words", "KEPT", "clean_text"]
    )


def test_job_matches_brute_force_without_python_udfs(spark, medium_dir, capsys):
    documents = corpus.read(medium_dir, "documents", "doc_id", "text", "source")
    verdicts = brute_force.quality_verdicts([row[1:] for row in documents])

    result_df = jobs.check_quality_rules(spark, medium_dir)

    expected = [
        (row[0], *brute_force.text_stats(row[1]), *verdict[:3])
        for row, verdict in zip(documents, verdicts)
    ]
    assert_same_rows(collect_rows(result_df), expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
