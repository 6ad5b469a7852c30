"""Check the popularity and bias baselines against hand-computed values and brute force."""

import math
import random

import pandas as pd
import pytest

from tastemill.operators import popularity
from tastemill.operators.bias import BiasSettings, fit_bias
from tastemill.operators.evaluation import summarise_errors, summarise_ranking
from tastemill.operators.popularity import fit_charts
from tests import brute_force
from tests.support import assert_same_rows, create_plays_df, collect_rows

# Track t4 ranks first by total plays and last by row count; t9 and u9 are not in the training set.
TRAIN = [
    *[("u1", "t1", 5), ("u1", "t2", 3), ("u1", "t3", 1), ("u2", "t1", 4)],
    *[("u2", "t2", 1), ("u3", "t1", 2), ("u3", "t4", 20), ("u4", "t3", 4)],
]
VALIDATION = [
    *[("u1", "t4", 2), ("u2", "t3", 3), ("u2", "t4", 3), ("u3", "t3", 1)],
    *[("u4", "t2", 6), ("u4", "t9", 1), ("u9", "t1", 2)],
]


def test_bias_model_matches_hand_computed_values(spark):
    model = fit_bias(create_plays_df(spark, TRAIN))

    biases = dict(collect_rows(model.to_table().select("id", "value")))
    errors = summarise_errors(model.predict(create_plays_df(spark, VALIDATION))).first()

    track_biases = {"t1": -4 / 3, "t2": -3, "t3": -2.5, "t4": 15}
    user_biases = {"u1": 5 / 18, "u2": -1 / 3, "u3": -5 / 6, "u4": 1.5}
    assert biases == pytest.approx({"": 5} | track_biases | user_biases)
    assert (errors.rmse, errors.mean_user_rmse) == pytest.approx((9.653065, 7.336590))


def test_bias_model_applies_damping_with_track_bias_disabled(spark):
    model = fit_bias(
        create_plays_df(spark, TRAIN), BiasSettings(use_tracks=False, damping=2)
    )

    [row] = model.predict(create_plays_df(spark, [("u3", "t4", 1)])).collect()

    assert row.prediction == pytest.approx(5 + (22 - 2 * 5) / (2 + 2))


def test_popularity_model_matches_hand_computed_values(spark):
    train_df = create_plays_df(spark, TRAIN)
    validation_df = create_plays_df(spark, VALIDATION)
    model = fit_charts(train_df)

    recs = sorted(
        collect_rows(
            model.recommend(validation_df, 2, exclude=train_df).select(
                "user_id", "pos", "track_id"
            )
        )
    )
    metrics = summarise_ranking(
        model.find_hits(validation_df, 2, exclude=train_df), 2
    ).first()

    assert " ".join(f"{user}:{track}" for user, _, track in recs) == (
        "u1:t4 u2:t3 u2:t4 u3:t2 u3:t3 u4:t1 u4:t2 u9:t1 u9:t2"
    )
    assert tuple(metrics) == pytest.approx((5, 0.75, 0.6, 0.803557))


@pytest.mark.parametrize("exclude_seen", [True, False])
@pytest.mark.parametrize(("page", "k"), [(1, 3), (4, 10), (16, 5), (7, 300)])
def test_recommendations_and_hits_are_exact_across_pages(
    spark, odd_dir, monkeypatch, page, k, exclude_seen
):
    monkeypatch.setattr(popularity, "PAGE", page)
    rows, held_out = (
        brute_force.plays(odd_dir, split) for split in ("train", "validation")
    )
    expected = brute_force.popularity_lists(rows, k, exclude_seen)
    ground_truth = brute_force.tracks_by_user(held_out)
    train_df = create_plays_df(spark, rows)
    model = fit_charts(train_df)
    exclude_df = train_df if exclude_seen else None

    recs_df = model.recommend(train_df, k, exclude_df).select(
        "user_id", "pos", "track_id"
    )
    hits = dict(
        collect_rows(
            model.find_hits(create_plays_df(spark, held_out), k, exclude_df).select(
                "user_id", "hits"
            )
        )
    )

    assert_same_rows(
        collect_rows(recs_df),
        [(user, *entry) for user in expected for entry in enumerate(expected[user], 1)],
    )
    for user in expected.keys() & ground_truth.keys():
        assert hits[user] == [
            pos
            for pos, track in enumerate(expected[user], 1)
            if track in ground_truth[user]
        ]
