"""Check the training jobs for held-out accuracy and recovery after an interruption."""

import hashlib
import logging
import math
import random

import pytest

from tastemill.operators.als import AlsTrainer
from tastemill.plans import serving, training
from tastemill.sides import TRACK, USER
from tastemill.sources.models import ModelStore
from tests import brute_force, datasets
from tests.support import (
    Stopped,
    assert_same_rows,
    record_calls,
    collect_rows,
    inject_failure_at_call,
    collect_vectors,
)


@pytest.fixture(scope="module")
def popularity_ndcg(medium_dir):
    recs = brute_force.popularity_lists(brute_force.plays(medium_dir, "train"))
    return brute_force.mean_ndcg(recs, brute_force.plays(medium_dir, "validation"))


def random_baseline_ndcg(data_dir, split):
    train_rows = brute_force.plays(data_dir, "train")
    rng = random.Random(1)
    tracks = sorted({track for _, track, _ in train_rows})
    recs = {
        user: rng.sample(tracks, 500) for user in brute_force.tracks_by_user(train_rows)
    }
    return brute_force.mean_ndcg(recs, brute_force.plays(data_dir, split))


def model_top_k_lists(model, k=500):
    return brute_force.top_k_lists(
        collect_vectors(model.vectors(USER)), collect_vectors(model.vectors(TRACK)), k
    )


def is_ten_percent_sample(n_sampled, data_dir):
    n_rows = len(brute_force.plays(data_dir, "train"))
    return abs(n_sampled - n_rows / 10) <= 5 * math.sqrt(n_rows * 0.09)


def test_saved_factors_reload_and_beat_popularity_baseline(
    spark, medium_dir, popularity_ndcg, tmp_path
):
    result_df = training.als_fit_factors(spark, medium_dir, output=str(tmp_path))

    store = ModelStore(spark, str(tmp_path))
    reloaded = store.load()
    assert_same_rows(
        collect_rows(reloaded.to_table().drop("code")), collect_rows(result_df)
    )
    assert (
        store.notes(1).items()
        >= {"rank": 8, "reg": 0.01, "iterations": 5, "seed": 125}.items()
    )
    assert sorted(collect_rows(reloaded.users.select(USER.code))) == [
        (code,) for code in range(reloaded.users.count())
    ]
    ndcg = brute_force.mean_ndcg(
        model_top_k_lists(reloaded), brute_force.plays(medium_dir, "validation")
    )
    assert ndcg >= 1.25 * popularity_ndcg


def test_serves_saved_model_with_non_default_rank(spark, odd_dir, tmp_path):
    training.als_fit_factors(spark, odd_dir, rank=3, output=str(tmp_path))

    published_df = serving.publish_recommendations(
        spark, odd_dir, model_dir=str(tmp_path), k=7
    )

    expected = model_top_k_lists(ModelStore(spark, str(tmp_path)).load(), 7)
    assert dict(collect_rows(published_df.select("user_id", "track_ids"))) == expected
    assert not serving.similar_tracks(spark, odd_dir, model_dir=str(tmp_path)).isEmpty()


def test_every_user_gets_k_ranked_recommendations(spark, medium_dir, popularity_ndcg):
    recs_pdf = (
        training.als_recommend_all_users(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )

    by_user = dict(iter(recs_pdf.groupby("user_id")))
    assert (
        by_user.keys()
        == brute_force.tracks_by_user(brute_force.plays(medium_dir, "train")).keys()
    )
    for user_recs in by_user.values():
        assert list(user_recs.pos) == list(range(1, 501))
        assert user_recs.track_id.is_unique and user_recs.score.is_monotonic_decreasing
    recs = {user: list(user_recs.track_id) for user, user_recs in by_user.items()}
    assert (
        brute_force.mean_ndcg(recs, brute_force.plays(medium_dir, "validation"))
        >= 1.25 * popularity_ndcg
    )


def test_rerun_overwrites_stored_recommendations(spark, odd_dir, tmp_path):
    for k in (5, 2):
        training.als_recommend_all_users(spark, odd_dir, k=k, output=str(tmp_path))

    stored_df = spark.read.parquet(f"{tmp_path}/lists").selectExpr(
        "user_id", "size(track_ids)"
    )

    users = brute_force.tracks_by_user(brute_force.plays(odd_dir, "train"))
    assert_same_rows(collect_rows(stored_df), [(user, 2) for user in users])


def test_better_model_is_promoted_after_interrupted_run(
    spark, medium_dir, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    fit_calls = record_calls(monkeypatch, AlsTrainer, "fit")
    inject_failure_at_call(monkeypatch, ModelStore, "promote", fatal_call=2)
    with pytest.raises(Stopped):
        training.refresh_and_promote_model(spark, medium_dir, output=str(tmp_path))
    assert store.current_version() == 1

    [row] = training.refresh_and_promote_model(
        spark, medium_dir, output=str(tmp_path)
    ).collect()

    validation_rows = brute_force.plays(medium_dir, "validation")
    played_pairs = {
        play[:2]
        for play in brute_force.plays(medium_dir, "train")
        + brute_force.count_logged_plays(medium_dir)
    }
    old_recs = model_top_k_lists(store.load(1))
    new_recs = model_top_k_lists(store.load(2))
    common_user_rows = [
        play for play in validation_rows if play[0] in old_recs and play[0] in new_recs
    ]
    assert (len(fit_calls), store.current_version(), row.promoted) == (1, 2, True)
    assert row.n_pairs == len(played_pairs - {play[:2] for play in validation_rows})
    assert row.n_users == len(brute_force.tracks_by_user(common_user_rows))
    assert row.stored_ndcg == pytest.approx(
        brute_force.mean_ndcg(old_recs, common_user_rows)
    )
    assert row.new_ndcg == pytest.approx(
        brute_force.mean_ndcg(new_recs, common_user_rows)
    )


def test_worse_model_is_saved_but_not_promoted(spark, tmp_path):
    tables = {
        "plays_train": [("ann", "old hit", 9), ("bob", "deep cut", 1)],
        "plays_validation": [("ann", "deep cut", 1)],
        "user_factors": [("ann", 0, [1.0] * 8)],
        "track_factors": [("deep cut", 0, [1.0] * 8), ("old hit", 1, [0.5] * 8)],
    }
    model_dir = str(tmp_path / "models")

    [row] = training.refresh_and_promote_model(
        spark, datasets.write(tmp_path, tables), output=model_dir
    ).collect()

    store = ModelStore(spark, model_dir)
    assert row.new_ndcg < row.stored_ndcg == 1
    assert (row.promoted, store.current_version()) == (False, 1)
    assert store.notes(2)["outcome"] == row.asDict()
