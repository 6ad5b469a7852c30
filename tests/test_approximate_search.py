"""Check approximate top-k results for length, exact scores, ordering and recall against brute force."""

import numpy as np
import pytest

from tastemill.operators import cells, search, shortlists, tiles
from tastemill.plans import serving
from tests import brute_force, datasets


def write_factors(output_dir, users, tracks):
    tables = {
        f"{side}_factors": [
            (f"{side}{code}", code, list(vector)) for code, vector in enumerate(vectors)
        ]
        for side, vectors in (("user", users), ("track", tracks))
    }
    return datasets.write(output_dir, tables)


@pytest.fixture(scope="module")
def shapeless_dir(tmp_path_factory):
    """Write random factors with no clusters or popular tracks for candidate generation to exploit."""
    rng = np.random.default_rng(5)
    tracks = rng.normal(size=(6000, 8))
    unit_tracks = tracks / np.linalg.norm(tracks, axis=1, keepdims=True)
    return write_factors(
        tmp_path_factory.mktemp("shapeless"), rng.normal(size=(3000, 8)), unit_tracks
    )


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    """Write user and track factors where a third are identical and another third are near-duplicates."""
    rng = np.random.default_rng(6)
    users, tracks = (
        np.vstack(
            [
                np.ones((size, 8)),
                rng.normal(1, 0.01, (size, 8)),
                rng.normal(size=(size, 8)),
                np.zeros((5, 8)),
            ]
        )
        for size in (800, 500)
    )
    return write_factors(tmp_path_factory.mktemp("copies"), users, tracks)


@pytest.fixture(params=["medium_dir", "shapeless_dir", "copies_dir", "odd_dir"])
def data_dir(request, monkeypatch):
    if request.param == "odd_dir":
        monkeypatch.setattr(search, "BLOCK_BYTES", 1500)
        monkeypatch.setattr(tiles, "TILE_QUERIES", 4)
        monkeypatch.setattr(cells, "CELL_MEMBERS", 10)
        monkeypatch.setattr(shortlists, "PILOTS_PER_CELL", 6)
    return request.getfixturevalue(request.param)


def compute_recalls(df, queries, candidates, k, skip_self=False):
    """Validate each top-k list and return its recall: the fraction of entries reaching the true k-th best score."""
    index_by_id = {candidate_id: index for index, candidate_id in enumerate(candidates)}
    candidate_matrix = np.array(list(candidates.values()))
    by_query = (
        df.toDF("query", "pos", "match", "score")
        .toArrow()
        .to_pandas()
        .sort_values("pos")
        .groupby("query")
    )
    assert set(by_query.groups) == set(queries)
    recalls = []
    for query, entries in by_query:
        scores = candidate_matrix @ queries[query]
        if skip_self:
            scores[index_by_id[query]] = -np.inf
        expected_scores = scores[
            [index_by_id[candidate_id] for candidate_id in entries.match]
        ]
        sort_keys = list(zip(-entries.score, entries.match, strict=True))
        assert list(entries.pos) == list(range(1, k + 1))
        assert sort_keys == sorted(set(sort_keys))
        assert np.abs(entries.score - expected_scores).max() < 1e-9
        recalls.append(np.mean(expected_scores >= np.partition(scores, -k)[-k] - 1e-9))
    return np.array(recalls)


def test_approx_recommendations_have_high_recall(spark, data_dir, medium_dir):
    users, tracks = (
        brute_force.load_vectors(data_dir, side) for side in ("user", "track")
    )
    k = 500 if data_dir == medium_dir else 10

    recalls = compute_recalls(
        serving.approx_recommend_all(spark, data_dir, k=k), users, tracks, k
    )

    assert recalls.mean() >= 0.93
    assert np.mean(recalls >= 0.7) >= 0.97


@pytest.mark.parametrize(
    ("options", "least_recall"),
    [({}, 0.9), ({"reach": 1.0}, 1.0)],
    ids=["default", "exact"],
)
def test_approx_similar_users_have_high_recall(
    spark, data_dir, monkeypatch, options, least_recall
):
    monkeypatch.setattr(cells, "CELL_MEMBERS", min(cells.CELL_MEMBERS, 60))
    users = brute_force.load_vectors(data_dir, "user")
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in users.items()
        if vector.any()
    }

    result_df = serving.approx_similar_users(spark, data_dir, **options)

    assert (
        compute_recalls(
            result_df, unit_vectors, unit_vectors, 10, skip_self=True
        ).mean()
        >= least_recall
    )


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    rng = np.random.default_rng(8)
    data_dir = write_factors(tmp_path, rng.normal(size=(3, 8)), rng.normal(size=(4, 8)))

    assert serving.approx_recommend_all(spark, data_dir).count() == 3 * 4
    assert serving.approx_similar_users(spark, data_dir).count() == 3 * 2
