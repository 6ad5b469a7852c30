"""Executor-side solver for the normal equations of implicit-feedback ALS.

The factor vector x of a user or item solves ``(G + sum(weight * y y^T) + reg * n * I) x = sum(target * y)``
(Hu, Koren and Volinsky, 2008). The sums run over its interaction history, y is the fixed-side factor
of an interaction, G is the Gram matrix of all fixed-side factors and n is its number of positive interactions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.batches import (
    MAX_BATCH_ELEMENTS,
    matrix_to_lists,
    batch_by_length,
    to_matrix,
)

HISTORY_METADATA_COLUMNS = ["id", "n_positive", "n_rows"]


class NormalEquations:
    """Solver for the systems of one ALS side (users or items), which share G and ``reg``.

    The systems are solved in G's eigenbasis, scaled so that ``G + reg * n * I`` becomes the identity.
    A history of length m < rank then needs only an m-by-m system.
    """

    def __init__(self, gram: np.ndarray, reg: float):
        self.rank = len(gram)
        self.reg = reg
        self.eigenvalues, self.basis = np.linalg.eigh(gram)

    def solve_histories(
        self, histories: pa.Table, vectors: pa.Table
    ) -> Iterator[pa.Table]:
        """Compute ``features`` and ``gain`` from each history's ``other``, ``weight`` and ``target`` lists.

        ``gain`` is the loss reduction achieved by the solution. For partial histories (``is_slice``),
        ``features`` holds the partial sums instead, to be aggregated and passed to :meth:`solve_sums`.
        """
        full_histories = histories.filter(pc.invert(histories["is_slice"]))
        rotated_factors = to_matrix(vectors["features"], self.rank) @ self.basis
        for metadata, *padded in _iter_padded_histories(
            full_histories, vectors["other"], rotated_factors
        ):
            yield _append_solution(
                metadata, *self._solve(*padded, self._scale(metadata))
            )
        if len(full_histories) < len(histories):
            for sums in sum_histories(
                histories.filter(histories["is_slice"]), vectors, self.rank
            ):
                yield sums.append_column("gain", pa.array(np.zeros(len(sums))))

    def solve_sums(self, sums: pa.RecordBatch) -> pa.RecordBatch:
        """Solve each id's normal equations from its aggregated sums."""
        totals = to_matrix(sums["features"], self.rank * (self.rank + 1)).reshape(
            -1, self.rank + 1, self.rank
        )
        scale = self._scale(sums)
        lhs = self.basis.T @ totals[:, :-1] @ self.basis
        rhs = totals[:, -1] @ self.basis * scale
        solution = _solve_plus_identity(
            lhs * scale[:, :, None] * scale[:, None, :], rhs
        )
        return _append_solution(
            sums.select(HISTORY_METADATA_COLUMNS), *self._restore(solution, rhs, scale)
        )

    def _solve(
        self,
        factors: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        scale: np.ndarray,
    ):
        factors *= scale[:, None, :]
        rhs = _weighted_sum(targets, factors)
        if factors.shape[1] < self.rank:
            dual_coefs = _solve_plus_identity(
                weights[:, :, None] * (factors @ factors.mT), targets
            )
            solution = _weighted_sum(dual_coefs, factors)
        else:
            factors *= np.sqrt(weights)[:, :, None]
            solution = _solve_plus_identity(factors.mT @ factors, rhs)
        return self._restore(solution, rhs, scale)

    def _scale(self, metadata: pa.Table | pa.RecordBatch) -> np.ndarray:
        # Without regularisation, directions in G's null space get a zero scale to avoid division by zero.
        diagonal = (
            self.eigenvalues + self.reg * np.asarray(metadata["n_positive"])[:, None]
        )
        is_nonzero = diagonal > self.eigenvalues[-1] * np.finfo(float).eps * self.rank
        return is_nonzero / np.sqrt(np.where(is_nonzero, diagonal, 1))

    def _restore(self, solution: np.ndarray, rhs: np.ndarray, scale: np.ndarray):
        return (solution * scale) @ self.basis.T, (solution * rhs).sum(axis=1)


def compute_gram(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    """Return the Gram matrix ``sum(y y^T)`` of the given vectors."""
    matrix = to_matrix(vectors, rank)
    return matrix.T @ matrix


def sum_histories(
    histories: pa.Table, vectors: pa.Table, rank: int
) -> Iterator[pa.Table]:
    """Yield each history's sums as ``features``: the rows of ``sum(weight * y y^T)``, then ``sum(target * y)``."""
    matrix = to_matrix(vectors["features"], rank)
    for metadata, factors, weights, targets in _iter_padded_histories(
        histories, vectors["other"], matrix, least_width=rank
    ):
        sums = (
            np.concatenate(
                [(factors * weights[:, :, None]).mT, targets[:, None, :]], axis=1
            )
            @ factors
        )
        yield metadata.append_column(
            "features", matrix_to_lists(sums.reshape(len(metadata), -1))
        )


def _iter_padded_histories(
    histories: pa.Table,
    factor_ids: pa.ChunkedArray,
    matrix: np.ndarray,
    least_width: int = 0,
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield metadata and padded factor, weight and target arrays for each batch of similar-length histories."""
    factor_idx = np.asarray(
        pc.index_in(pc.list_flatten(histories["other"]), factor_ids)
    )
    weights, targets = (
        np.asarray(pc.list_flatten(histories[name])) for name in ("weight", "target")
    )
    sizes = np.asarray(pc.list_value_length(histories["other"]))
    offsets = np.cumsum(sizes) - sizes
    metadata = histories.select([*HISTORY_METADATA_COLUMNS, "is_slice"])
    for rows, width in batch_by_length(
        sizes.clip(min=least_width), MAX_BATCH_ELEMENTS // matrix.shape[1]
    ):
        valid_mask = np.arange(width) < sizes[rows, None]
        flat_idx = offsets[rows, None] + np.arange(width) * valid_mask
        yield metadata.take(rows), matrix[factor_idx[flat_idx]], weights[
            flat_idx
        ] * valid_mask, targets[flat_idx] * valid_mask


def _append_solution(
    metadata: pa.Table | pa.RecordBatch, solution: np.ndarray, gains: np.ndarray
):
    features = matrix_to_lists(solution.reshape(len(gains), -1))
    return metadata.append_column("features", features).append_column(
        "gain", pa.array(gains)
    )


def _weighted_sum(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (weights[:, None, :] @ vectors)[:, 0]


def _solve_plus_identity(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    lhs += np.eye(lhs.shape[-1])
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
