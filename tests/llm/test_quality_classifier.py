"""Evaluate the quality classifier on held-out rows."""

import random
import zlib

import numpy as np
import pytest

from tastemill.llm import jobs, quality_classifier
from tastemill.llm.additive_model import BoostingSettings, fit_additive_model
from tastemill.llm.quality_classifier import fit_quality_model, score_quality
from tastemill.llm.text_features import FEATURES, extract_text_features
from tastemill.runtime import create_local_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, record_calls, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def accuracy(model, features, labels):
    return np.mean((model.probability(features) > 0.5) == labels)


def test_features_match_expected_values_regardless_of_batch():
    text = "Ab é é é é 12#!\nend.\nend.".encode()

    empty_features, features, _ = extract_text_features([b"", text, text])

    assert not empty_features.any()
    assert features.tolist() == extract_text_features([text])[0].tolist()
    expected = {
        "upper_case_share": 1 / 25,
        "digit_share": 2 / 25,
        "non_ascii_share": 4 / 25,
        "n_words": 8,
    }
    expected |= {
        "stutter_share": 4 / 8,
        "repeated_triple_share": 1 / 8,
        "repeated_line_share": 1 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_main_effects_learn_interval_but_xor_requires_pairwise_interaction():
    train, test = np.random.default_rng(1).uniform(-1, 1, (2, 4000, 4))

    def label_interval(features):
        return (abs(features[:, 0]) < 0.4).astype(int)

    def label_xor(features):
        return (features[:, 1] * features[:, 3] > 0).astype(int)

    interaction_model = fit_additive_model(train, label_xor(train))

    assert (
        accuracy(
            fit_additive_model(train, label_interval(train), BoostingSettings(pairs=0)),
            test,
            label_interval(test),
        )
        > 0.98
    )
    assert (
        accuracy(
            fit_additive_model(train, label_xor(train), BoostingSettings(pairs=0)),
            test,
            label_xor(test),
        )
        < 0.6
    )
    assert accuracy(interaction_model, test, label_xor(test)) > 0.95
    assert interaction_model.terms[4].features == (1, 3)


def test_trains_on_bounded_sample_and_scores_all_edge_case_rows(spark, monkeypatch):
    fit_calls = record_calls(monkeypatch, quality_classifier, "fit_additive_model")
    rng = random.Random(2)
    texts = [
        corpus.prose(rng, 80) if doc_id % 2 else "BUY!! $$$ " * rng.randint(5, 50)
        for doc_id in range(1000, 1200)
    ]
    rows = [
        *enumerate(texts, 1000),
        *corpus.generate_edge_case_documents(),
        (None, "no id"),
        *[(1001, texts[1])] * 50,
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(1000, 1150)] * 2 + [
        (1001, None),
        (1003, 7),
        (None, 1),
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows)
    )

    scored_df = score_quality(
        documents_df,
        fit_quality_model(
            documents_df,
            create_local_dataframe(spark, labels, LABELS_SCHEMA),
            max_examples=60,
        ),
    )

    [(examples, _, _)] = fit_calls
    scores = collect_rows(scored_df.select("doc_id", "score"))
    assert (len(examples), len(scores)) == (60, len(rows))
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(1000, 1200)
    )
    assert dict(scores)[rows[200][0]] == dict(scores)[rows[201][0]]
    corpus.assert_columns_preserved(scored_df, replaced=["score"])


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0), (1, 1)], 0.5, 0.5), ([(1, 1)], 0.6, 1)],
)
def test_handles_few_or_no_labels(spark, labels, low, high):
    documents_df = corpus.create_documents_df(spark, [(1, "a text"), (2, None)])
    scored_df = score_quality(
        documents_df,
        fit_quality_model(
            documents_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
        ),
    )
    assert [
        low <= score <= high for (score,) in collect_rows(scored_df.select("score"))
    ] == [True, True]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents = corpus.read(medium_dir, "documents")
    labels = corpus.read(medium_dir, "labels")
    perturbed_tables = {
        "documents": [
            (doc_id, text, "xx", None, 0) for doc_id, text, *_ in reversed(documents)
        ],
        "labels": [
            (doc_id, quality ^ is_held_out(doc_id), 0) for doc_id, quality, _ in labels
        ],
    }

    result = collect_rows(jobs.classify_quality(spark, medium_dir))

    assert all(
        row[1:] == (is_held_out(row[0]), row[2], int(row[2] >= 0.3)) for row in result
    )
    predictions = {doc_id: prediction for doc_id, _, _, prediction in result}
    for label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, quality, _ in labels
            if is_held_out(doc_id) and quality == label
        ]
        assert np.mean([predictions[doc_id] == label for doc_id in held_out_ids]) >= 0.9
    assert_same_rows(
        collect_rows(
            jobs.classify_quality(spark, corpus.write(tmp_path, perturbed_tables))
        ),
        result,
    )
