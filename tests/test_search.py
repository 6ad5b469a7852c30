"""Test that exact search matches brute force, including when candidates span multiple blocks."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.functions.batches import matrix_to_lists, batch_by_length
from tastemill.functions.scoring import Block, best_matches
from tastemill.operators import cells, search, tiles
from tastemill.operators.search import VectorIndex
from tastemill.runtime import create_local_dataframe
from tests import brute_force
from tests.support import record_calls, collect_rows, create_vectors_df


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(tiles, "TILE_QUERIES", 16)
    monkeypatch.setattr(cells, "CELL_MEMBERS", 20)


def test_top_k_prunes_blocks_of_low_norm_vectors(spark, tiny_blocks, monkeypatch):
    rng = np.random.default_rng(3)
    candidates = {f"c{i}": rng.normal(size=4) / (1 + i) for i in range(400)}
    queries = {f"q{i}": rng.normal(size=4) for i in range(30)}
    tile_calls = record_calls(monkeypatch, VectorIndex, "_tiles")

    index = VectorIndex(create_vectors_df(spark, candidates), rank=4)
    actual = dict(
        collect_rows(
            index.top_k(create_vectors_df(spark, queries), 5).select("id", "matches.id")
        )
    )

    assert actual == {
        query_id: [id for id, _ in brute_force.top_k(query, candidates, 5)]
        for query_id, query in queries.items()
    }
    [(_, query_blocks_df)] = tile_calls
    assert (
        query_blocks_df.count()
        < 0.2 * len(queries) * len(candidates) / index.block_rows
    )


@pytest.mark.parametrize("sweep_targets", [search.SWEEP_TARGETS, 40])
def test_percentile_ranks_send_query_to_each_block_at_most_once_per_pass(
    spark, tiny_blocks, monkeypatch, sweep_targets
):
    monkeypatch.setattr(search, "SWEEP_TARGETS", sweep_targets)
    rng = np.random.default_rng(4)
    matrix = np.vstack([rng.normal(size=(190, 4)), np.zeros((5, 4)), np.ones((5, 4))])
    queries = {"guest": rng.normal(size=4), "zero": np.zeros(4)} | {
        f"q{i}": rng.normal(size=4) for i in range(8)
    }
    target_indices = {
        query_id: rng.choice(200, 200 if query_id == "guest" else 25, replace=False)
        for query_id in queries
    }
    rows = [
        (query_id, queries[query_id], f"c{i}", 1.0 + i, 1)
        for query_id in queries
        for i in target_indices[query_id]
    ]
    targets_df = create_local_dataframe(
        spark,
        rows,
        "id string, features array<double>, other string, weight double, n_rows long",
    )
    tile_calls = record_calls(monkeypatch, VectorIndex, "_tiles")

    index = VectorIndex(
        create_vectors_df(spark, {f"c{i}": vector for i, vector in enumerate(matrix)}),
        rank=4,
    )
    actual = dict(collect_rows(index.share_ahead(targets_df).select("id", "share")))

    for query_id, query in queries.items():
        scores = (matrix * query).sum(axis=1)
        percentile_ranks = [
            np.mean(scores > scores[i]) + np.mean(scores == scores[i]) / 2
            for i in target_indices[query_id]
        ]
        assert actual[query_id] == pytest.approx(
            np.average(percentile_ranks, weights=1.0 + target_indices[query_id])
        )
    [(_, query_blocks_df)] = tile_calls
    n_passes = sum(
        math.ceil(len(indices) / sweep_targets) for indices in target_indices.values()
    )
    assert (
        0
        < query_blocks_df.count()
        <= n_passes * (math.ceil(200 / index.block_rows) - 1)
    )


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 1000),
    n_candidates=st.sampled_from([0, 1, 7, 300, 1500]),
    k=st.sampled_from([1, 3, 40, 2000]),
    n_distinct=st.sampled_from([1, 5, 2000]),
    scale=st.sampled_from([1e-30, 1.0, 1e30]),
)
def test_single_block_matches_brute_force_with_ties_and_exclusions(
    seed, n_candidates, k, n_distinct, scale
):
    rng = np.random.default_rng(seed)
    pool = (
        (rng.normal(size=(n_distinct, 5)) * rng.lognormal(size=(n_distinct, 1)) * scale)
        .astype("f4")
        .astype(float)
    )
    vectors = pool[rng.integers(n_distinct, size=n_candidates)]
    candidate_ids = [f"c{i}" for i in rng.permutation(n_candidates)]
    queries = np.vstack([np.zeros(5), rng.normal(size=(5, 5)).astype("f4")])
    exclusions = [
        [candidate_id for candidate_id in candidate_ids if rng.random() < rate]
        for rate in (0.5, 0, 0.1, 0.5, 0.99, 1)
    ]
    block = Block.of(
        pa.table(
            {
                "id": pa.array(candidate_ids, pa.string()),
                "features": matrix_to_lists(vectors),
            }
        ),
        rank=5,
    )
    batch = pa.table(
        {
            "id": range(6),
            "features": matrix_to_lists(queries),
            "exclude": [[*ids, "other"] for ids in exclusions],
        }
    )

    results = pa.concat_tables(best_matches(batch, block, k, ["id"])).to_pylist()

    assert len(results) == len(queries)
    for result in results:
        expected = brute_force.top_k(
            queries[result["id"]],
            dict(zip(candidate_ids, vectors)),
            k,
            set(exclusions[result["id"]]),
        )
        assert [match["id"] for match in result["matches"]] == [
            candidate_id for candidate_id, _ in expected
        ]
        assert all(
            math.isclose(match["score"], score)
            for match, (_, score) in zip(result["matches"], expected)
        )


@given(st.lists(st.integers(0, 300), max_size=80), st.integers(1, 500))
def test_batch_by_length_covers_each_row_once_within_budget(sizes, budget):
    batches = list(batch_by_length(np.array(sizes, dtype=int), budget))

    assert sorted(row for rows, _ in batches for row in rows) == list(range(len(sizes)))
    for rows, max_size in batches:
        assert max_size == max(sizes[row] for row in rows)
        assert len(rows) == 1 or len(rows) * max_size <= budget


def test_top_k_rejects_zero_k(spark):
    vectors_df = create_vectors_df(spark, {"a": np.ones(2)})
    with pytest.raises(ValueError, match="at least 1"):
        VectorIndex(vectors_df, rank=2).top_k(vectors_df, 0)
