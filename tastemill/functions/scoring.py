"""Executor-side scoring of a batch of query vectors against a size-bounded block of candidates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.batches import (
    MAX_BATCH_ELEMENTS,
    batch_by_length,
    slice_by_size,
    to_lists,
    to_matrix,
)

# Summation order changes a dot product by less than this value times the rank and both vector norms.
ROUNDING_TOLERANCE = 2.0**-50

# Queries to score per scan of a large block. With fewer, the scan is limited by memory bandwidth.
MIN_BATCH_QUERIES = 8


class Block(NamedTuple):
    """Candidates sorted by descending L2 norm (``lengths``), one per column of ``vectors``."""

    ids: pa.Array
    id_order: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, candidates: pa.Table, rank: int) -> "Block":
        features = candidates["features"]
        n_rows = len(candidates)
        # Convert the vectors in chunks to avoid materialising a full intermediate copy.
        chunks = slice_by_size(np.full(n_rows, rank), MAX_BATCH_ELEMENTS)
        norms = np.concatenate(
            [
                np.linalg.norm(to_matrix(features[chunk], rank), axis=1)
                for chunk in chunks
            ]
        )
        rows_by_id = np.asarray(pc.sort_indices(candidates["id"]), dtype=np.int64)
        id_order = np.argsort(-norms[rows_by_id], kind="stable")
        rows_by_norm = rows_by_id[id_order]
        column_idx = np.argsort(rows_by_norm)
        vectors = np.empty((rank, n_rows))
        for chunk in chunks:
            vectors[:, column_idx[chunk]] = to_matrix(features[chunk], rank).T
        return cls(
            candidates["id"].combine_chunks().take(rows_by_norm),
            id_order,
            vectors,
            norms[rows_by_norm],
        )

    def depths(self, query_norms: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Count, per query, the candidates whose norm is large enough to reach its score threshold."""
        min_norms = np.divide(
            thresholds,
            query_norms,
            out=np.zeros(len(thresholds)),
            where=query_norms > 0,
        )
        return len(self.lengths) - np.searchsorted(
            self.lengths[::-1], min_norms * (1 - 1e-9)
        )


def best_matches(
    queries: pa.Table,
    block: Block,
    k: int,
    keep: list[str],
    decimals: int | None = None,
) -> Iterator[pa.Table]:
    """Yield the ``keep`` columns and each query's top ``k`` ``matches``, breaking ties by ascending id.

    Queries may have an ``exclude`` column (ids to skip) and a ``floor`` column (a score below which
    matches can be pruned). Matrix multiplication is only used to shortlist candidates. These are
    rescored in a fixed summation order, so equal vectors tie exactly regardless of batch or BLAS library.
    """
    for rows, candidate_idx, scores, counts in _iter_top_k_indices(
        queries, block, k, decimals
    ):
        entries = pa.StructArray.from_arrays(
            [block.ids.take(candidate_idx), scores], ["id", "score"]
        )
        yield queries.select(keep).take(rows).append_column(
            "matches", to_lists(entries, counts)
        )


def wanted_matches(
    queries: pa.Table, block: Block, k: int, longest_beyond: float | None
) -> Iterator[pa.Table]:
    """Yield each query's ``id`` and, in ``found``, the ``pos`` and ``id`` of each ``wanted`` item in its top ``k``.

    ``is_settled`` is true if no candidate outside the block could enter the top ``k``.
    ``longest_beyond`` is an upper bound on the norm of those candidates, or None if there are none.
    """
    relevant_idx = _ids_to_indices(queries["wanted"], block)
    stride = len(block.ids) + 1
    norms = np.linalg.norm(to_matrix(queries["features"], len(block.vectors)), axis=1)
    for rows, candidate_idx, scores, counts in _iter_top_k_indices(
        queries, block, k, None
    ):
        batch_relevant = relevant_idx.take(rows)
        query_idx = np.repeat(np.arange(len(rows)), counts)
        ends = np.cumsum(counts)
        relevant_keys = np.asarray(
            pc.list_parent_indices(batch_relevant)
        ) * stride + np.asarray(batch_relevant.flatten())
        hits = np.flatnonzero(
            np.isin(query_idx * stride + candidate_idx, relevant_keys)
        )
        positions = (hits - (ends - counts)[query_idx[hits]] + 1).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [positions, block.ids.take(candidate_idx[hits])], ["pos", "id"]
        )
        is_settled = np.full(len(rows), longest_beyond is None)
        if longest_beyond is not None:
            full_list_idx = np.flatnonzero(counts == k)
            is_settled[full_list_idx] = scores[ends[full_list_idx] - 1] > norms[
                rows[full_list_idx]
            ] * longest_beyond * (1 + 1e-9)
        hit_lists = to_lists(entries, np.bincount(query_idx[hits], minlength=len(rows)))
        yield pa.table(
            {
                "id": queries["id"].take(rows),
                "found": hit_lists,
                "is_settled": is_settled,
            }
        )


def _iter_top_k_indices(
    queries: pa.Table, block: Block, k: int, decimals: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per batch, the query row indices, flattened top-k candidate indices and scores, and match counts."""
    rank, n_candidates = block.vectors.shape
    vectors = to_matrix(queries["features"], rank)
    norms = np.linalg.norm(vectors, axis=1)
    tolerance = norms * block.lengths.max(initial=0) * rank * ROUNDING_TOLERANCE + (
        10.0**-decimals if decimals else 0
    )
    excluded_idx = (
        _ids_to_indices(queries["exclude"], block)
        if "exclude" in queries.column_names
        else None
    )
    initial_thresholds = (
        np.asarray(queries["floor"]) if "floor" in queries.column_names else -np.inf
    )

    def compute_approx_scores(rows: np.ndarray, depth: int) -> np.ndarray:
        scores = vectors[rows] @ block.vectors[:, :depth]
        # All candidates tie for a zero query vector, so shortlist them by id instead.
        scores[norms[rows] == 0] = -block.id_order[:depth]
        if excluded_idx is not None:
            batch_excluded = excluded_idx.take(rows)
            query_idx = np.asarray(pc.list_parent_indices(batch_excluded))
            candidate_idx = np.asarray(batch_excluded.flatten())
            scores[
                query_idx[candidate_idx < depth], candidate_idx[candidate_idx < depth]
            ] = -np.inf
        return scores

    # Score the highest-norm candidates first to get a threshold that prunes most low-norm ones without scoring them.
    thresholds = np.where(norms > 0, initial_thresholds, -np.inf)
    if n_candidates > 3 * (initial_depth := 2 * k + 256):
        for rows, depth in batch_by_length(np.full(len(vectors), initial_depth)):
            thresholds[rows] = np.maximum(
                thresholds[rows],
                _kth_score_lower_bound(compute_approx_scores(rows, depth), k),
            )

    for rows, depth in batch_by_length(
        block.depths(norms, thresholds - tolerance),
        MAX_BATCH_ELEMENTS,
        MIN_BATCH_QUERIES,
    ):
        approx_scores = compute_approx_scores(rows, depth)
        cutoffs = np.nan_to_num(
            np.maximum(thresholds[rows], _kth_score_lower_bound(approx_scores, k))
            - tolerance[rows]
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(approx_scores >= cutoffs[:, None]), max(depth, 1)
        )
        yield rows, *_rank_candidates(
            vectors[rows], block, query_idx, candidate_idx, k, decimals
        )


def count_ahead(queries: pa.Table, block: Block) -> Iterator[pa.Table]:
    """Yield each query's ``id`` and, in ``ahead``, the weighted count of candidates that outscore its ``targets``.

    Each target has a ``weight`` and a score range from ``low`` to ``high``. Candidates scoring
    within that range are ties and count as 0.5.
    """
    vectors = to_matrix(queries["features"], len(block.vectors))
    thresholds = np.asarray(queries["floor"])
    all_targets = queries["targets"].combine_chunks()
    weighted_counts = np.zeros(len(vectors))
    for rows, depth in batch_by_length(
        block.depths(np.linalg.norm(vectors, axis=1), thresholds),
        MAX_BATCH_ELEMENTS,
        MIN_BATCH_QUERIES,
    ):
        scores = np.sort(vectors[rows] @ block.vectors[:, :depth])
        targets = all_targets.take(rows)
        query_idx = np.asarray(pc.list_parent_indices(targets))
        lows, highs, weights = (
            np.asarray(targets.flatten().field(name))
            for name in ("low", "high", "weight")
        )
        n_below = (
            _count_below(scores, query_idx, lows)
            + _count_below(scores, query_idx, np.nextafter(highs, np.inf))
        ) / 2
        weighted_counts[rows] = np.bincount(
            query_idx, weights * (depth - n_below), len(rows)
        )
    yield queries.select(["id"]).append_column("ahead", pa.array(weighted_counts))


def _count_below(
    sorted_scores: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the scores below each threshold in the corresponding sorted row, using a vectorised binary search."""
    counts = np.zeros(len(rows), dtype=np.int64)
    width = sorted_scores.shape[1]
    for bit in reversed(range(width.bit_length())):
        next_counts = np.minimum(counts + (1 << bit), width)
        counts = np.where(
            sorted_scores[rows, next_counts - 1] < thresholds, next_counts, counts
        )
    return counts


def _rank_candidates(
    vectors: np.ndarray,
    block: Block,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score the (query, candidate) pairs and keep the top ``k`` per query. ``query_idx`` must be sorted ascending."""
    scores = np.zeros(len(candidate_idx))
    for query_values, candidate_values in zip(vectors.T, block.vectors, strict=True):
        scores += query_values.take(query_idx) * candidate_values.take(candidate_idx)
    if decimals:
        scores = scores.round(decimals) + 0.0
    counts = np.bincount(query_idx, minlength=len(vectors))
    offsets = np.cumsum(counts) - counts
    top_k = _argsort_within_groups(
        offsets, counts, scores, block.id_order[candidate_idx]
    )[np.arange(len(candidate_idx)) - offsets[query_idx] < k]
    return candidate_idx[top_k], scores[top_k], counts.clip(max=k)


def _argsort_within_groups(
    offsets: np.ndarray, counts: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the indices that sort each contiguous group by descending score, then by ``tiebreakers``.

    Sorting the groups as matrix rows and then re-sorting only the ties is several times faster than a three-key sort.
    """
    valid_mask = np.arange(counts.max(initial=0)) < counts[:, None]
    sort_keys = np.full(valid_mask.shape, np.inf)
    sort_keys[valid_mask] = -scores
    order = (np.argsort(sort_keys) + offsets[:, None])[valid_mask]
    is_run_start = np.diff(scores[order], prepend=np.nan) != 0
    is_run_start[offsets[counts > 0]] = True
    tied_idx = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    order[tied_idx] = order[tied_idx][
        np.lexsort((tiebreakers[order[tied_idx]], np.cumsum(is_run_start[tied_idx])))
    ]
    return order


def _ids_to_indices(id_lists: pa.ChunkedArray, block: Block) -> pa.ListArray:
    candidate_idx = pc.index_in(pc.list_flatten(id_lists), block.ids).fill_null(
        len(block.ids)
    )
    return to_lists(
        np.asarray(candidate_idx),
        np.asarray(pc.list_value_length(id_lists).fill_null(0)),
    )


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score: the k-th highest maximum over groups of columns."""
    n_rows, n_scores = scores.shape
    if n_scores < k:
        return np.full(n_rows, -np.inf)
    group_size = max(1, n_scores // (4 * k + 256))
    n_groups = n_scores // group_size
    maxima = (
        scores[:, : group_size * n_groups]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]
