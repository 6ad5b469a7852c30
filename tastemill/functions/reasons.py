"""Executor-side computation of user factors, recommendations and explanations from complete play histories."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.defaults import DECIMALS
from tastemill.functions.batches import (
    MAX_BATCH_ELEMENTS,
    matrix_to_lists,
    batch_by_length,
    to_matrix,
)
from tastemill.functions.normal_equations import (
    HISTORY_METADATA_COLUMNS,
    NormalEquations,
    sum_histories,
)
from tastemill.functions.scoring import Block, best_matches


def explain_histories(
    histories: pa.Table, tracks: pa.Table, equations: NormalEquations, k: int
) -> Iterator[pa.Table]:
    """Yield each user's top ``k`` unplayed ``tracks``, with the played track that contributes most to each score."""
    histories = histories.filter(pc.field("n_positive") > 0).sort_by("id")
    if not len(histories):
        return
    rank = equations.rank
    tracks = tracks.sort_by("other")
    track_factors = to_matrix(tracks["features"], rank)
    sums = (
        pa.concat_tables(sum_histories(histories, tracks, rank))
        .sort_by("id")
        .combine_chunks()
    )
    users = equations.solve_sums(sums).append_column("exclude", histories["other"])
    block = Block.of(tracks.rename_columns(["id", "features"]), rank)
    rec_lists = (
        pa.concat_tables(best_matches(users, block, k, ["id"], DECIMALS))
        .sort_by("id")["matches"]
        .combine_chunks()
    )
    recs = rec_lists.flatten()
    user_idx = np.asarray(pc.list_parent_indices(rec_lists))
    recommended_idx = np.asarray(pc.index_in(recs.field("id"), tracks["other"]))

    played_idx = np.asarray(
        pc.index_in(pc.list_flatten(histories["other"]), tracks["other"])
    )
    targets = np.asarray(pc.list_flatten(histories["target"]))
    sizes = np.asarray(pc.list_value_length(histories["other"]))
    offsets = np.cumsum(sizes) - sizes
    top_contributor_idx = np.zeros(len(recs), dtype=np.int64)
    max_contributions = np.zeros(len(recs))
    for rows, width in batch_by_length(
        sizes[user_idx].clip(min=rank), MAX_BATCH_ELEMENTS // rank
    ):
        # Solve with the recommended track's factor z as the right-hand side to get Wz,
        # where W is the inverse of the user's system matrix.
        user_sums = sums.take(user_idx[rows])
        systems = np.hstack(
            [
                to_matrix(user_sums["features"], rank * (rank + 1))[:, :-rank],
                track_factors[recommended_idx[rows]],
            ]
        )
        solutions = equations.solve_sums(
            user_sums.select(HISTORY_METADATA_COLUMNS).append_column(
                "features", matrix_to_lists(systems)
            )
        )
        # Pad short histories with their first track, which cannot change the top contributor.
        flat_idx = offsets[user_idx[rows], None] + np.arange(width) * (
            np.arange(width) < sizes[user_idx[rows], None]
        )
        similarities = np.einsum(
            "nwr,nr->nw",
            track_factors[played_idx[flat_idx]],
            to_matrix(solutions["features"], rank),
        )
        contributions = np.where(
            targets[flat_idx] > 0,
            (similarities * targets[flat_idx]).round(DECIMALS),
            -np.inf,
        )
        max_contributions[rows] = contributions.max(axis=1) + 0.0
        top_contributor_idx[rows] = np.where(
            contributions == max_contributions[rows, None],
            played_idx[flat_idx],
            len(tracks),
        ).min(axis=1)
    yield pa.table(
        {
            "user_id": histories["id"].take(user_idx),
            "pos": (
                np.arange(len(recs)) - np.searchsorted(user_idx, user_idx) + 1
            ).astype(np.int32),
            "track_id": recs.field("id"),
            "score": recs.field("score"),
            "because_track_id": tracks["other"].take(top_contributor_idx),
            "contribution": max_contributions,
        }
    )
