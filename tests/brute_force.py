"""Brute-force reference implementations that operate on plain Python rows."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests import datasets

type Vectors = dict[str, np.ndarray]


def plays(data_dir: str, split: str) -> list[tuple]:
    return [row for row in datasets.read(data_dir, f"plays_{split}") if None not in row]


def count_logged_plays(data_dir: str) -> list[tuple]:
    pair_counts = Counter(
        (user, track)
        for _, user, track, _, _ in set(datasets.read(data_dir, "play_log"))
    )
    return [(*pair, count) for pair, count in pair_counts.items() if None not in pair]


def sum_by_pair(rows: list[tuple]) -> list[tuple]:
    totals = defaultdict(int)
    for user, track, count in rows:
        totals[user, track] += count
    return [(*pair, total) for pair, total in totals.items()]


def flipped(rows: list[tuple]) -> list[tuple]:
    return [(track, user, count) for user, track, count in rows]


def load_vectors(data_dir: str, side: str) -> Vectors:
    return {
        entity_id: np.array(features)
        for entity_id, _, features in datasets.read(data_dir, f"{side}_factors")
        if features
        and len(features) == 8
        and None not in features
        and np.isfinite(features).all()
    }


def build_normal_equations(
    rows: list[tuple], fixed_vectors: Vectors, reg: float = 0.01
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Accumulate the normal equations for each id from (id, other id, rating) rows."""
    gram = sum(np.outer(vector, vector) for vector in fixed_vectors.values())
    equations = defaultdict(lambda: (gram.copy(), np.zeros(len(gram))))
    for entity_id, other_id, rating in rows:
        lhs, rhs = equations[entity_id]
        lhs += abs(rating) * np.outer(fixed_vectors[other_id], fixed_vectors[other_id])
        if rating > 0:
            lhs += reg * np.eye(len(gram))
            rhs += (1 + rating) * fixed_vectors[other_id]
    return dict(equations)


def solve(rows: list[tuple], fixed_vectors: Vectors, reg: float = 0.01) -> Vectors:
    return {
        entity_id: np.linalg.lstsq(*system)[0]
        for entity_id, system in build_normal_equations(
            rows, fixed_vectors, reg
        ).items()
    }


def top_k(
    query: np.ndarray, candidates: Vectors, k: int, exclude=()
) -> list[tuple[str, float]]:
    scores = [
        (entity_id, math.fsum(query * vector))
        for entity_id, vector in candidates.items()
        if entity_id not in exclude
    ]
    return sorted(scores, key=lambda entry: (-entry[1], entry[0]))[:k]


def top_k_lists(users: Vectors, tracks: Vectors, k: int = 500) -> dict[str, list[str]]:
    track_ids = sorted(tracks)
    matrix = np.array([tracks[track_id] for track_id in track_ids])
    top_indices = {
        user: np.argsort(-(matrix * vector).sum(axis=1), kind="stable")[:k]
        for user, vector in users.items()
    }
    return {
        user: [track_ids[index] for index in indices]
        for user, indices in top_indices.items()
    }


def popularity_lists(
    train: list[tuple], k: int = 500, exclude_seen: bool = False
) -> dict[str, list[str]]:
    row_counts = Counter(track for _, track, _ in train)
    ranked_tracks = sorted(row_counts, key=lambda track: (-row_counts[track], track))
    return {
        user: [
            track for track in ranked_tracks if not (exclude_seen and track in seen)
        ][:k]
        for user, seen in tracks_by_user(train).items()
    }


def tracks_by_user(rows: list[tuple]) -> dict[str, set[str]]:
    tracks = defaultdict(set)
    for user, track, _ in rows:
        tracks[user].add(track)
    return dict(tracks)


def list_metrics(
    recommended: list[str], relevant: set[str], k: int = 500
) -> tuple[float, float, float]:
    hits = [pos for pos, track in enumerate(recommended, 1) if track in relevant]
    hits_at_k = [pos for pos in hits if pos <= k]
    ideal_dcg = sum(
        1 / math.log2(pos + 1) for pos in range(1, min(k, len(relevant)) + 1)
    )
    average_precision = sum(n_hits / pos for n_hits, pos in enumerate(hits, 1)) / len(
        relevant
    )
    return (
        average_precision,
        len(hits_at_k) / k,
        sum(1 / math.log2(pos + 1) for pos in hits_at_k) / ideal_dcg,
    )


def user_metrics(
    recommendations: dict[str, list[str]], held_out: list[tuple], k: int = 500
) -> np.ndarray:
    """Return one row of average precision, precision and NDCG per held-out user with a recommendation list."""
    ground_truth = tracks_by_user(held_out)
    return np.array(
        [
            list_metrics(recommendations[user], relevant, k)
            for user, relevant in ground_truth.items()
            if user in recommendations
        ]
    )


def mean_ndcg(recommendations: dict[str, list[str]], held_out: list[tuple]) -> float:
    return user_metrics(recommendations, held_out)[:, 2].mean()
