"""Executor-side partial aggregation of one ALS side's normal equations from the other side's histories.

Each user block computes its contribution to every track's sums. The contribution is shuffled as ``sums``, with
the symmetric matrix packed as a triangle, or as the raw interaction ``pairs`` when those take less space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.batches import (
    MAX_BATCH_ELEMENTS,
    matrix_to_lists,
    release_memory,
    batch_by_length,
    slice_by_size,
    to_lists,
    to_matrix,
)


def compute_partial_sums(histories: pa.Table, factors: pa.Table, rank: int) -> pa.Table:
    """Return partial sums for each ``other`` id in the histories, given the ``factors`` for each history's ``id``."""
    release_memory()
    other_ids = pc.dictionary_encode(
        pc.list_flatten(histories["other"])
    ).combine_chunks()
    weights, targets = (
        np.asarray(pc.list_flatten(histories[name])) for name in ("weight", "target")
    )
    lengths = np.asarray(pc.list_value_length(histories["other"]))
    factor_idx = np.repeat(
        np.asarray(pc.index_in(histories["id"], factors["id"])), lengths
    )
    matrix = to_matrix(factors["features"], rank)

    def aggregate_chunk(
        ids: pa.Array, order: np.ndarray, sizes: np.ndarray
    ) -> pa.Table:
        is_summed = sizes * (rank + 2) > _packed_triangle_mask(rank).sum()
        summed_pair_mask = np.repeat(is_summed, sizes)
        sums = _sum_groups(
            order[summed_pair_mask],
            sizes[is_summed],
            weights,
            targets,
            factor_idx,
            matrix,
        )
        raw_idx = order[~summed_pair_mask]
        pairs = np.column_stack(
            [weights[raw_idx], targets[raw_idx], matrix[factor_idx[raw_idx]]]
        )
        return pa.table(
            {
                "id": ids,
                "sums": to_lists(sums.ravel(), is_summed * sums.shape[1]),
                "pairs": to_lists(pairs.ravel(), ~is_summed * sizes * (rank + 2)),
            }
        )

    order, sizes = _group_by_owner(
        np.asarray(other_ids.indices), len(other_ids.dictionary)
    )
    offsets = np.append(0, np.cumsum(sizes))
    return pa.concat_tables(
        aggregate_chunk(
            other_ids.dictionary[chunk],
            order[offsets[chunk.start] : offsets[chunk.stop]],
            sizes[chunk],
        )
        for chunk in slice_by_size(sizes, MAX_BATCH_ELEMENTS // rank)
    )


def chunk_partial_sums(
    shares: pa.Table, ids: pa.Table, rank: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield (partial sums, ids) chunks, keeping all partial sums for an id together.

    Chunk sizes account for the output, since an infrequent id's total takes far more memory than its partial sums.
    """
    group_idx = np.asarray(pc.index_in(shares["id"], ids["id"]))
    sizes = sum(
        np.asarray(pc.list_value_length(shares[name])) for name in ("sums", "pairs")
    )
    for chunk in slice_by_size(
        np.bincount(group_idx, sizes, len(ids)) + rank * (rank + 1), MAX_BATCH_ELEMENTS
    ):
        yield shares.filter((chunk.start <= group_idx) & (group_idx < chunk.stop)), ids[
            chunk
        ]
    release_memory()


def total_shares(shares: pa.Table, ids: pa.Table, rank: int) -> pa.Table:
    """Merge each id's partial sums into ``features``: the rows of ``sum(weight * y y^T)``, then ``sum(target * y)``."""
    group_idx = np.asarray(pc.index_in(shares["id"], ids["id"]))
    pairs = np.asarray(pc.list_flatten(shares["pairs"])).reshape(-1, rank + 2)
    n_pairs = np.asarray(pc.list_value_length(shares["pairs"])) // (rank + 2)
    order, sizes = _group_by_owner(np.repeat(group_idx, n_pairs), len(ids))
    sums = _sum_groups(
        order, sizes, pairs[:, 0], pairs[:, 1], np.arange(len(pairs)), pairs[:, 2:]
    )
    np.add.at(
        sums,
        group_idx[n_pairs == 0],
        np.asarray(pc.list_flatten(shares["sums"])).reshape(-1, sums.shape[1]),
    )

    packed_idx = np.zeros((rank + 1, rank), dtype=np.int64)
    packed_idx[_packed_triangle_mask(rank)] = np.arange(sums.shape[1])
    packed_idx[:-1] = np.maximum(packed_idx[:-1], packed_idx[:-1].T)
    return ids.append_column(
        "features", matrix_to_lists(sums.take(packed_idx.ravel(), axis=1))
    )


def _packed_triangle_mask(rank: int) -> np.ndarray:
    """Return a mask selecting the lower triangle of ``sum(weight * y y^T)`` and the ``sum(target * y)`` row below it."""
    return np.tri(rank + 1, rank, dtype=bool)


def _group_by_owner(
    group_idx: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.argsort(group_idx), np.bincount(group_idx, minlength=n_groups)


def _sum_groups(
    order: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    factor_idx: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    """Return packed sums for each contiguous group of pairs in ``order``. ``factor_idx`` maps pairs to matrix rows."""
    rank = matrix.shape[1]
    triangle_mask = _packed_triangle_mask(rank)
    offsets = np.cumsum(sizes) - sizes
    nonempty_groups = np.flatnonzero(sizes)
    sums = np.zeros((len(sizes), triangle_mask.sum()))
    for batch, width in batch_by_length(
        sizes[nonempty_groups].clip(min=rank), MAX_BATCH_ELEMENTS // rank
    ):
        rows = nonempty_groups[batch]
        valid_mask = np.arange(width) < sizes[rows, None]
        pair_idx = order[offsets[rows, None] + np.arange(width) * valid_mask]
        vectors = matrix[factor_idx[pair_idx]]
        weighted = (vectors * (weights[pair_idx] * valid_mask)[:, :, None]).mT
        sums[rows] = (
            np.concatenate(
                [weighted, (targets[pair_idx] * valid_mask)[:, None, :]], axis=1
            )
            @ vectors
        )[:, triangle_mask]
    return sums
