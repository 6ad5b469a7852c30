"""Test that jobs clean up temporary files and avoid unnecessary data movement, using synthetic plays."""

import tracemalloc
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from tastemill.functions.batches import matrix_to_lists
from tastemill.functions.scoring import Block, best_matches
from tastemill.functions.shares import compute_partial_sums
from tastemill.operators import explanations, joins, least_squares, search
from tastemill.operators.als import AlsSettings, fit_als
from tastemill.operators.bias import trace_alternating_fit
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.least_squares import Histories, aggregate_evidence
from tastemill.operators.search import VectorIndex
from tastemill.plans.training import als_convergence
from tastemill.runtime import (
    ScratchStorage,
    materialize,
    run_concurrently,
    create_local_dataframe,
)
from tastemill.sides import PAIR, SIDES
from tastemill.streaming.model import stream_refresh_recommendations
from tests import datasets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_plays_df,
    record_calls,
    collect_rows,
    create_vectors_df,
    collect_vectors,
)


@pytest.fixture(scope="module")
def plays():
    """Generate plays with skewed popularity, duplicate pairs, counts of any sign and a user who plays every track."""
    rng = np.random.default_rng(3)
    samples = zip(
        rng.integers(60, size=900),
        rng.zipf(1.3, 900) % 90,
        rng.integers(-1, 6, 900),
        strict=True,
    )
    rows = [(f"u{user}", f"t{track}", int(count)) for user, track, count in samples]
    return rows + [("everything", f"t{track}", 1) for track in range(90)]


def random_vectors(ids, rank=3):
    rng = np.random.default_rng(5)
    return {entity_id: rng.normal(size=rank) for entity_id in sorted(set(ids))}


def get_active_shuffle_ids(spark):
    statuses = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    return set(statuses.keys().mkString(" ").split())


def vector_bytes(broadcast_calls):
    """Estimate the total size of the rank-8 vectors broadcast during training, assuming single precision."""
    return sum(
        len(table) for _, table in broadcast_calls if isinstance(table, pa.Table)
    ) * (32 + joins.ROW_OVERHEAD_BYTES)


def measure_peak_memory(func):
    """Call `func` and return its result and the peak traced memory in bytes, including NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def vector_table(matrix, id_col="id"):
    return pa.table(
        {id_col: np.arange(len(matrix)), "features": matrix_to_lists(matrix)}
    )


def disjoint_histories(n_users, history_length):
    """Build packed histories in which each track is played by exactly one user."""
    tracks = np.arange(n_users * history_length).reshape(n_users, history_length)
    counts = np.full(n_users, history_length)
    scalar_cols = {
        "id": np.arange(n_users),
        "n_positive": counts,
        "n_rows": counts,
        "is_slice": np.zeros(n_users, bool),
    }
    list_cols = {
        "other": tracks,
        "weight": np.ones(tracks.shape),
        "target": np.full(tracks.shape, 2.0),
    }
    return pa.table(
        scalar_cols
        | {name: matrix_to_lists(values) for name, values in list_cols.items()}
    )


def test_materialize_cleans_up_shuffle_files(spark):
    initial_shuffle_ids = get_active_shuffle_ids(spark)
    counts_df = (
        spark.range(100)
        .groupBy((F.col("id") % 2).alias("parity"))
        .count()
        .repartition(3)
    )

    materialized_df = materialize(counts_df)

    assert get_active_shuffle_ids(spark) <= initial_shuffle_ids
    assert (
        sorted(collect_rows(materialized_df))
        == sorted(collect_rows(counts_df))
        == [(0, 50), (1, 50)]
    )


def test_track_sums_are_computed_from_user_partitioned_histories(
    spark, plays, monkeypatch
):
    monkeypatch.setattr(least_squares, "SLICE_PAIRS", 12)
    monkeypatch.setattr(least_squares, "BLOCK_BYTES", 300_000)
    users = random_vectors(user for user, _, _ in plays)
    evidence_df = aggregate_evidence(
        create_plays_df(spark, plays), PAIR, F.col("count")
    )

    with closing(
        Histories(
            evidence_df.withColumnsRenamed({"user_id": "id", "track_id": "other"}), 3
        )
    ) as histories:
        actual = collect_vectors(
            histories.sums_of_others(create_vectors_df(spark, users), 3)
        )

    expected = {track: np.zeros(12) for _, track, _ in plays}
    for user, track, count in plays:
        vector = users[user]
        expected[track] += np.append(
            abs(count) * np.outer(vector, vector), (count > 0) * (1 + count) * vector
        )
    assert actual.keys() == expected.keys()
    for track, sums in expected.items():
        np.testing.assert_allclose(actual[track], sums, atol=1e-9)


def test_fit_als_destroys_all_broadcasts(spark, plays, monkeypatch):
    broadcast_calls = record_calls(monkeypatch, SparkContext, "broadcast")
    destroy_calls = record_calls(monkeypatch, Broadcast, "destroy")

    fit_als(create_plays_df(spark, plays), AlsSettings(iterations=2))

    assert len(broadcast_calls) == len(destroy_calls) == 4


@pytest.mark.parametrize(
    "block_bytes", [search.BLOCK_BYTES, 1500], ids=["one block", "many blocks"]
)
def test_find_in_top_k_returns_only_hits(spark, plays, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    users = random_vectors(user for user, _, _ in plays) | {
        "u1": np.zeros(3),
        "without plays": np.ones(3),
    }
    tracks = {
        track_id: vector**3
        for track_id, vector in random_vectors(track for _, track, _ in plays).items()
    }
    relevant = {row[:2] for row in plays}
    excluded = {row[:2] for row in plays[::5]}
    pair_dfs = (
        create_local_dataframe(spark, rows, "id string, other string")
        for rows in (relevant, excluded)
    )

    hits_df = VectorIndex(create_vectors_df(spark, tracks), 3).find_in_top_k(
        create_vectors_df(spark, users), 5, *pair_dfs
    )

    def get_expected_hits(user):
        ranked = sorted(
            (-(users[user] @ tracks[track]), track)
            for track in tracks
            if (user, track) not in excluded
        )
        return [
            {"pos": pos, "id": track}
            for pos, (_, track) in enumerate(ranked[:5], 1)
            if (user, track) in relevant
        ]

    assert dict(collect_rows(hits_df)) == {
        user: get_expected_hits(user) for user in users
    }


def test_batched_shuffle_solve_matches_broadcast_solve(spark, plays, monkeypatch):
    monkeypatch.setattr(least_squares, "BLOCK_BYTES", 300_000)
    monkeypatch.setattr(
        least_squares, "WAVE_BLOCKS", 0.006 / spark.sparkContext.defaultParallelism
    )
    tracks_df = create_vectors_df(spark, random_vectors(track for _, track, _ in plays))
    evidence_df = aggregate_evidence(
        create_plays_df(spark, plays), PAIR, F.col("count")
    )

    with closing(
        Histories(
            evidence_df.withColumnsRenamed({"user_id": "id", "track_id": "other"}), 3
        )
    ) as histories:
        save_calls = record_calls(monkeypatch, ScratchStorage, "save")
        broadcast, shuffled = (
            collect_vectors(histories.solve(tracks_df, 3, 0.1, n_bytes))
            for n_bytes in (0, 1 << 40)
        )

    assert len(save_calls) > 1 and shuffled.keys() == broadcast.keys()
    for user, vector in broadcast.items():
        np.testing.assert_allclose(shuffled[user], vector, atol=1e-9)


def test_user_vectors_above_broadcast_threshold_are_not_collected(
    spark, plays, monkeypatch
):
    many_user_plays = [
        (f"{user}-{i % 7}", track, count)
        for i, (user, track, count) in enumerate(plays)
    ]
    expected = fit_als(
        create_plays_df(spark, many_user_plays), AlsSettings(iterations=2)
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    broadcast_calls = record_calls(monkeypatch, SparkContext, "broadcast")

    model = fit_als(create_plays_df(spark, many_user_plays), AlsSettings(iterations=2))

    assert [len(table) for _, table in broadcast_calls] == [90, 90]
    for side in SIDES:
        actual = collect_vectors(model.vectors(side))
        for entity_id, vector in collect_vectors(expected.vectors(side)).items():
            np.testing.assert_allclose(actual[entity_id], vector, atol=1e-5)


def test_histories_are_split_into_bounded_chunks():
    batch = pa.record_batch(
        {"id": list(range(40)), "other": [[7] * (1 + i % 5) for i in range(40)]}
    )

    chunks = list(least_squares._chunk_histories(iter([batch, batch]), 20))

    assert pa.concat_tables(chunks).to_pylist() == 2 * batch.to_pylist()
    assert max(sum(map(len, chunk["other"].to_pylist())) for chunk in chunks) < 25


def test_explanations_for_unsliced_histories_skip_joins_and_match_sliced_results(
    spark, plays, monkeypatch
):
    tracks_df = create_vectors_df(spark, random_vectors(f"t{i}" for i in range(3, 93)))
    join_path_calls = record_calls(monkeypatch, explanations, "one_row_per_match")

    unsliced_rows = collect_rows(
        explanations.recommend_with_explanations(
            create_plays_df(spark, plays), tracks_df, 3, 5
        )
    )
    assert unsliced_rows and not join_path_calls

    monkeypatch.setattr(least_squares, "SLICE_PAIRS", 8)
    assert_same_rows(
        collect_rows(
            explanations.recommend_with_explanations(
                create_plays_df(spark, plays), tracks_df, 3, 5
            )
        ),
        unsliced_rows,
    )
    assert join_path_calls


def test_recommendation_refresh_deduplicates_plays_only_once(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    original_lists_for = FactorModel.lists_for

    def explain_and_recommend(model, users, k, exclude):
        exclude.explain()
        return original_lists_for(model, users, k, exclude)

    monkeypatch.setattr(FactorModel, "lists_for", explain_and_recommend)
    recommendations_df = stream_refresh_recommendations(
        spark, odd_dir, output=str(tmp_path)
    )

    plan_lines = capsys.readouterr().out.splitlines()
    assert plan_lines and not any(
        "Aggregate" in line and "track_id" in line for line in plan_lines
    )
    assert_matches_sql(recommendations_df, "stream_refresh_recommendations", odd_dir)


def test_alternating_fit_colocates_rows_by_user(spark, plays, monkeypatch):
    plays_df = create_plays_df(spark, plays)
    persist_calls = record_calls(monkeypatch, type(plays_df), "persist")

    trace_alternating_fit(plays_df, plays_df, 1)

    user_partitions = collect_rows(
        persist_calls[0][0].select("user_id_index", F.spark_partition_id()).distinct()
    )
    users, partitions = map(set, zip(*user_partitions, strict=True))
    assert len(partitions) > 1 and len(user_partitions) < len(users) + len(partitions)


def test_scoring_memory_does_not_grow_with_long_tail_candidates():
    rng = np.random.default_rng(7)
    users = vector_table(rng.random((4000, 8)))
    head_vectors = rng.random((1000, 8))

    def measure_scoring_memory(n_tail):
        block = Block.of(
            vector_table(np.vstack([head_vectors, rng.random((n_tail, 8)) / 1000])), 8
        )
        n_lists, peak_bytes = measure_peak_memory(
            lambda: sum(map(len, best_matches(users, block, 500, ["id"])))
        )
        assert n_lists == len(users)
        return peak_bytes

    assert measure_scoring_memory(400_000) < 1.2 * measure_scoring_memory(40_000)


def test_partial_sums_are_built_without_extra_copy():
    users = np.random.default_rng(7).random((10_000, 16))
    histories = disjoint_histories(len(users), 60)

    partial_sums, peak_bytes = measure_peak_memory(
        lambda: compute_partial_sums(histories, vector_table(users), 16)
    )

    pairs = np.asarray(
        partial_sums.sort_by("id")["pairs"].combine_chunks().flatten()
    ).reshape(-1, 18)
    np.testing.assert_array_equal(pairs[:, 2:], users.repeat(60, axis=0))
    assert peak_bytes < 1.4 * partial_sums.nbytes


def test_als_skips_broadcasts_when_max_iterations_is_high(
    spark, plays, tmp_path, monkeypatch
):
    data_dir = datasets.write(tmp_path, {"plays_train": plays})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    broadcast_calls = record_calls(monkeypatch, SparkContext, "broadcast")

    losses = collect_rows(als_convergence(spark, data_dir, tolerance=1e9))
    assert not broadcast_calls

    assert_same_rows(
        losses,
        collect_rows(als_convergence(spark, data_dir, tolerance=1e9, max_iterations=2)),
    )
    assert broadcast_calls


def test_candidate_block_is_built_with_single_copy_of_vectors():
    matrix = np.random.default_rng(7).random((300_000, 16))
    candidates = vector_table(matrix)

    block, peak_bytes = measure_peak_memory(lambda: Block.of(candidates, 16))

    np.testing.assert_array_equal(block.vectors.T, matrix[np.asarray(block.ids)])
    assert peak_bytes < 1.6 * matrix.nbytes


def test_solve_converts_shuffled_vectors_in_chunks(spark, plays, monkeypatch):
    monkeypatch.setattr(least_squares, "PACK_PAIRS", 30_000)
    cogroup_calls = record_calls(monkeypatch, least_squares, "apply_to_cogroups")
    evidence_df = aggregate_evidence(
        create_plays_df(spark, plays), PAIR, F.col("count")
    )
    with closing(
        Histories(
            evidence_df.withColumnsRenamed({"user_id": "id", "track_id": "other"}), 8
        )
    ) as histories:
        histories.solve(
            create_vectors_df(spark, random_vectors((row[1] for row in plays), 8)),
            8,
            0.1,
            1 << 40,
        )
    solve_block = cogroup_calls[-1][3]
    tracks = np.random.default_rng(7).random((600_000, 8))
    block = disjoint_histories(1000, 600), vector_table(tracks, "other")

    solution, peak_bytes = measure_peak_memory(lambda: solve_block(*block))

    assert sorted(solution["id"].to_pylist()) == list(range(1000))
    assert peak_bytes < tracks.nbytes / 3


def test_normal_equations_for_rare_tracks_are_not_all_held_in_memory(
    spark, plays, monkeypatch
):
    cogroup_calls = record_calls(monkeypatch, least_squares, "apply_to_cogroups")
    users = random_vectors((row[0] for row in plays), 8)
    evidence_df = aggregate_evidence(
        create_plays_df(spark, plays), PAIR, F.col("count")
    )
    with closing(
        Histories(
            evidence_df.withColumnsRenamed({"user_id": "id", "track_id": "other"}), 8
        )
    ) as histories:
        histories.solve_others(create_vectors_df(spark, users), 8, 0.1)
    solve_block = cogroup_calls[-1][3]
    matrix = np.array(list(users.values()))
    partial_sums = compute_partial_sums(
        disjoint_histories(len(matrix), 2000), vector_table(matrix), 8
    )
    tracks = disjoint_histories(len(partial_sums), 1)

    solution, peak_bytes = measure_peak_memory(
        lambda: solve_block(partial_sums, tracks)
    )

    regularized_gram = matrix.T @ matrix + 0.1 * np.eye(8)
    expected = [
        np.linalg.solve(regularized_gram + np.outer(vector, vector), 2 * vector)
        for vector in matrix
    ]
    np.testing.assert_allclose(
        solution.sort_by("id")["features"].to_pylist(),
        np.repeat(expected, 2000, 0),
        atol=1e-9,
    )
    assert peak_bytes < len(tracks) * regularized_gram.nbytes


def test_fit_als_shuffle_joins_are_not_auto_broadcast(spark, plays, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plays_df = create_plays_df(spark, plays)
    checkpoint_calls = record_calls(monkeypatch, type(plays_df), "checkpoint")

    fit_als(plays_df, AlsSettings(iterations=1))

    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for (df,) in checkpoint_calls
    )
    assert "Join" in plans and "Broadcast" not in plans


def test_concurrent_searches_broadcast_track_vectors_once(spark, plays, monkeypatch):
    model = fit_als(create_plays_df(spark, plays), AlsSettings(iterations=1))
    broadcast_calls = record_calls(monkeypatch, SparkContext, "broadcast")

    counts = run_concurrently(spark, lambda k: model.recommend(k).count(), (1, 2, 3))

    assert counts == [61, 122, 183] and len(broadcast_calls) == 1
