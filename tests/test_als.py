"""Check that fitted ALS factors satisfy the normal equations under every solver strategy."""

from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tastemill.operators import joins, least_squares
from tastemill.operators.als import AlsSettings, AlsTrainer, fit_als
from tastemill.operators.factor_model import FactorModel
from tastemill.plans import serving, training
from tastemill.sides import TRACK, USER
from tests import brute_force
from tests.support import (
    assert_same_rows,
    check_concurrently,
    create_plays_df,
    record_calls,
    collect_rows,
    collect_vectors,
)


@pytest.fixture(params=["balanced", "hot ids"])
def solver(request, monkeypatch):
    """Run a test with default thresholds, then with ones low enough to treat the data as large and skewed."""
    if request.param == "hot ids":
        monkeypatch.setattr(least_squares, "SLICE_PAIRS", 12)
        monkeypatch.setattr(least_squares, "BLOCK_BYTES", 8000)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def assert_users_satisfy_normal_equations(model, rows, reg):
    users = collect_vectors(model.vectors(USER))
    tracks = collect_vectors(model.vectors(TRACK))
    assert set(users) == {user for user, _, _ in rows}
    assert set(tracks) == {track for _, track, _ in rows}
    for user, (lhs, rhs) in brute_force.build_normal_equations(
        rows, tracks, reg
    ).items():
        assert np.linalg.norm(lhs @ users[user] - rhs) <= 1e-4 * np.linalg.norm(
            rhs
        ), user


def flatten_vectors(vectors, *prefix):
    return [
        (*prefix, key, dim, float(value))
        for key, vector in vectors.items()
        for dim, value in enumerate(vector)
    ]


def test_user_factors_satisfy_normal_equations(spark, odd_dir, solver):
    rows = brute_force.plays(odd_dir, "train")
    param_grid = [
        AlsSettings(iterations=2),
        AlsSettings(iterations=2, alpha=10, scaling="log", reg=1.0),
        AlsSettings(iterations=1, rank=60),
        AlsSettings(iterations=1, rank=100, reg=1.5),
        AlsSettings(iterations=1, rank=3, reg=0.0),
    ]

    def check(settings):
        model = trainer.fit(settings)
        scale = (
            (lambda count: np.sign(count) * np.log1p(abs(count)))
            if settings.scaling == "log"
            else float
        )
        ratings = [
            (user, track, settings.alpha * scale(count)) for user, track, count in rows
        ]
        assert_users_satisfy_normal_equations(model, ratings, settings.reg)
        assert not collect_vectors(model.vectors(USER))["grump"].any()
        assert not collect_vectors(model.vectors(TRACK))["flop"].any()

    with AlsTrainer(create_plays_df(spark, rows)) as trainer:
        check_concurrently(spark, check, param_grid)


def test_fit_handles_degenerate_input(spark, solver):
    non_positive_rows = [("u", "t", 0), ("v", "t", -1)]
    rank_deficient_rows = [("u", "t", 1), ("v", "s", 0), ("u", "s", -2)]

    def check(rows):
        assert_users_satisfy_normal_equations(
            fit_als(create_plays_df(spark, rows), AlsSettings(iterations=2)), rows, 0.01
        )

    check_concurrently(
        spark, check, [[], [("u", "t", 3)], non_positive_rows, rank_deficient_rows]
    )


def test_fit_is_independent_of_block_count_slice_size_and_join_strategy(
    spark, odd_dir, monkeypatch
):
    plays_df = create_plays_df(spark, brute_force.plays(odd_dir, "train"))

    def fit(n_blocks, slice_pairs, broadcast_bytes):
        monkeypatch.setattr(least_squares, "block_count", lambda *_: n_blocks)
        monkeypatch.setattr(least_squares, "SLICE_PAIRS", slice_pairs)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
        model = fit_als(plays_df, AlsSettings(iterations=2))
        return [
            row
            for side in (USER, TRACK)
            for row in flatten_vectors(collect_vectors(model.vectors(side)), side.name)
        ]

    expected = fit(1, 10**6, 10**9)

    assert_same_rows(fit(13, 30, 10**9), expected, 1e-5)
    assert_same_rows(fit(4, 7, 0), expected, 1e-5)


def test_fit_recovers_synthetic_preferences(spark, solver):
    pairs = [
        (user, track)
        for user in range(200)
        for track in range(80)
        if user % 4 == track % 4
    ]
    held_out = {
        (f"u{user}", f"t{track}")
        for user, track in pairs
        if (user // 4 + track // 4) % 5 == 0
    }
    rows = [(f"u{user}", f"t{track}", 1 + (user + track) % 5) for user, track in pairs]
    train_df = create_plays_df(spark, [row for row in rows if row[:2] not in held_out])

    model = fit_als(train_df, AlsSettings(rank=4, reg=0.1, iterations=8))

    assert (
        set(
            collect_rows(
                model.recommend(4, exclude=train_df).select("user_id", "track_id")
            )
        )
        == held_out
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, odd_dir, solver):
    rows = brute_force.plays(odd_dir, "train")
    settings = AlsSettings(iterations=2)
    baseline_model = fit_als(create_plays_df(spark, rows), settings)
    reordered_model = fit_als(
        create_plays_df(spark, rows[::-1]).repartition(3), settings
    )
    for side in (USER, TRACK):
        expected = flatten_vectors(collect_vectors(baseline_model.vectors(side)))
        assert_same_rows(
            flatten_vectors(collect_vectors(reordered_model.vectors(side))),
            expected,
            1e-5,
        )


def test_predict_recommend_and_fold_in_match_spark_ml(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers([0, 0, -1], [30, 40, 6], (600, 3)).tolist()
    encoded_df = spark.createDataFrame(rows, "user int, item int, rating int")
    ml_model = ALS(rank=6, regParam=0.1, maxIter=3, implicitPrefs=True, seed=1).fit(
        encoded_df
    )
    model = FactorModel(
        ml_model.userFactors.selectExpr(
            "string(id) user_id", "id user_id_index", "features"
        ),
        ml_model.itemFactors.selectExpr(
            "string(id) track_id", "id track_id_index", "features"
        ),
        rank=6,
    )
    plays_df = encoded_df.selectExpr(
        "string(user) user_id", "string(item) track_id", "rating count"
    )

    predictions_df = ml_model.transform(encoded_df).selectExpr(
        "string(user)", "string(item)", "rating", "prediction"
    )
    assert_same_rows(
        collect_rows(model.predict(plays_df)), collect_rows(predictions_df), 1e-5
    )
    expected_recs = [
        (str(user), pos, str(entry.item), entry.rating)
        for user, entries in ml_model.recommendForAllUsers(5).collect()
        for pos, entry in enumerate(entries, 1)
    ]
    assert_same_rows(collect_rows(model.recommend(5)), expected_recs, 1e-5)
    refitted_df = model.fold_in(plays_df, USER, reg=0.1).withColumnRenamed(
        "user_id", "id"
    )
    assert_same_rows(
        flatten_vectors(collect_vectors(refitted_df)),
        flatten_vectors(collect_vectors(model.vectors(USER))),
        1e-5,
    )


def test_warm_start_matches_brute_force(spark, odd_dir, solver):
    rows = brute_force.plays(odd_dir, "train")
    stored_factors = brute_force.load_vectors(odd_dir, "user")
    users = {user: stored_factors.get(user, np.zeros(8)) for user, _, _ in rows}
    for _ in range(5):
        tracks = brute_force.solve(brute_force.flipped(rows), users)
        users = brute_force.solve(rows, tracks)

    result_df = training.als_warm_start(spark, odd_dir)

    assert_same_rows(
        collect_rows(result_df),
        flatten_vectors(users, "user") + flatten_vectors(tracks, "track"),
    )


def test_new_users_are_folded_in_from_their_logged_plays(spark, odd_dir, solver):
    users, tracks = (
        brute_force.load_vectors(odd_dir, side) for side in ("user", "track")
    )
    rows = [
        row
        for row in brute_force.count_logged_plays(odd_dir)
        if row[0] not in users and row[1] in tracks
    ]
    row_counts = Counter(user for user, _, _ in rows)
    expected = [
        (*row, row_counts[row[0]])
        for row in flatten_vectors(brute_force.solve(rows, tracks))
    ]

    assert expected
    assert_same_rows(collect_rows(training.fold_in_new_users(spark, odd_dir)), expected)


def test_new_tracks_are_folded_in_from_their_listeners(spark, odd_dir, solver):
    users, tracks = (
        brute_force.load_vectors(odd_dir, side) for side in ("user", "track")
    )
    plays_by_track = brute_force.flipped(brute_force.plays(odd_dir, "train"))
    rows = [row for row in plays_by_track if row[0] not in tracks and row[1] in users]
    row_counts = Counter(track for track, _, _ in rows)
    expected = [
        (*row, row_counts[row[0]])
        for row in flatten_vectors(brute_force.solve(rows, users))
    ]

    assert expected
    assert_same_rows(
        collect_rows(training.fold_in_new_tracks(spark, odd_dir)), expected
    )


def test_explanations_report_top_contributing_track(spark, odd_dir, solver):
    tracks = brute_force.load_vectors(odd_dir, "track")
    rows = [row for row in brute_force.plays(odd_dir, "train") if row[1] in tracks]
    expected = []
    for user, (lhs, _) in brute_force.build_normal_equations(rows, tracks).items():
        user_plays, weights = [row for row in rows if row[0] == user], Counter()
        for _, track, count in user_plays:
            weights += {track: (1 + count) * (count > 0)}
        factor_terms = {
            track: np.linalg.solve(lhs, tracks[track]) * weight
            for track, weight in weights.items()
        }
        candidates = []
        for track in (
            tracks.keys() - {row[1] for row in user_plays} if factor_terms else ()
        ):
            contributions = {
                source: float(tracks[track] @ term)
                for source, term in sorted(factor_terms.items())
            }
            source = max(
                contributions, key=lambda track_id: round(contributions[track_id], 9)
            )
            candidates.append(
                (
                    track,
                    round(sum(contributions.values()), 9),
                    source,
                    round(contributions[source], 9),
                )
            )
        top_candidates = sorted(
            candidates, key=lambda candidate: (-candidate[1], candidate[0])
        )[:10]
        expected += [
            (user, pos, *candidate) for pos, candidate in enumerate(top_candidates, 1)
        ]

    assert expected
    assert_same_rows(
        collect_rows(serving.explain_recommendations(spark, odd_dir)), expected
    )


def test_training_loss_matches_fitted_model_loss(spark, odd_dir, solver):
    plays_df = create_plays_df(spark, brute_force.plays(odd_dir, "train"))
    with AlsTrainer(plays_df) as trainer:
        _, second_loss = islice(trainer.losses(), 2)
        model = trainer.fit(AlsSettings(iterations=2))
    assert second_loss == pytest.approx(model.loss(plays_df).first().loss, rel=1e-6)


@pytest.mark.parametrize(
    ("dataset", "settles"), [("medium_dir", True), ("odd_dir", False)]
)
def test_training_stops_at_convergence_or_max_iterations(
    spark, request, dataset, settles
):
    data_dir = request.getfixturevalue(dataset)

    iterations, losses, converged = zip(
        *sorted(collect_rows(training.als_convergence(spark, data_dir))), strict=True
    )

    assert iterations == tuple(range(1, len(losses) + 1))
    assert converged == (
        False,
        *(before - after <= 0.01 * abs(before) for before, after in pairwise(losses)),
    )
    assert converged == (
        (False,) * (len(converged) - 1) + (True,) if settles else (False,) * 20
    )
    assert all(after <= before for before, after in pairwise(losses))
    assert losses[-1] < sum(
        1 + count for _, _, count in brute_force.plays(data_dir, "train") if count > 0
    )


@pytest.mark.parametrize(
    "wrong",
    [{"rank": 0}, {"iterations": 0}, {"reg": -1}, {"alpha": -1}, {"scaling": "sqrt"}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        AlsSettings(**wrong)
