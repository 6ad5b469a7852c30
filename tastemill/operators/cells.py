"""Partitions vectors into Voronoi cells by cosine similarity."""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.functions.batches import MAX_BATCH_ELEMENTS, to_lists, to_matrix
from tastemill.operators.sampling import sample_exactly

CELL_MEMBERS = 512
MAX_CELLS = 65_536


class DirectionCells:
    """Assigns each vector to the cell of the randomly sampled anchor with the highest cosine similarity.

    Sampling anchors from the data keeps cells small in dense regions. The number of cells grows with
    the square root of the row count, up to ``MAX_CELLS``, which bounds the broadcast size.
    """

    def __init__(self, vectors: DataFrame, rank: int, n_rows: int, seed: int = SEED):
        n_cells = min(ceil(n_rows / CELL_MEMBERS), 2 * isqrt(n_rows), MAX_CELLS)
        sampled = to_matrix(
            sample_exactly(vectors, "id", n_cells, n_rows, seed).toArrow()["features"],
            rank,
        )
        norms = np.linalg.norm(sampled, axis=1, keepdims=True)
        anchors = np.unique(sampled / np.where(norms > 0, norms, 1), axis=0)
        self._anchors = vectors.sparkSession.sparkContext.broadcast(anchors)

    def home(self, vector_col: str) -> Column:
        """Return the id of the cell that each vector is assigned to."""
        anchors = self._anchors

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            cell_ids = [
                similarities.argmax(axis=1)
                for _, similarities in _iter_anchor_similarities(vectors, anchors.value)
            ]
            return pa.array(np.concatenate(cell_ids), pa.int32())

        return assign_cell(vector_col)

    def others_within(self, vector_col: str, cell_col: str, radius: Column) -> Column:
        """Return the cells other than ``cell_col`` that may contain a point within ``radius`` of a unit vector.

        Each cell lies entirely beyond the hyperplane halfway between its anchor and the vector's assigned anchor.
        """
        anchors = self._anchors

        @F.arrow_udf("array<int>")
        def find_nearby_cells(
            vectors: pa.Array, cell_ids: pa.Array, radii: pa.Array
        ) -> pa.Array:
            chunks = []
            for row_slice, similarities in _iter_anchor_similarities(
                vectors, anchors.value
            ):
                assigned_cells = np.asarray(cell_ids[row_slice])[:, None]
                anchor_distances = np.sqrt(
                    2
                    + 1e-12
                    - 2 * anchors.value[assigned_cells[:, 0]] @ anchors.value.T
                )
                margins = (
                    np.take_along_axis(similarities, assigned_cells, axis=1)
                    - similarities
                )
                is_near = (
                    margins
                    <= np.asarray(radii[row_slice])[:, None] * anchor_distances + 1e-14
                )
                np.put_along_axis(is_near, assigned_cells, False, axis=1)
                chunks.append(
                    to_lists(
                        np.nonzero(is_near)[1].astype(np.int32), is_near.sum(axis=1)
                    )
                )
            return pa.concat_arrays(chunks)

        return find_nearby_cells(vector_col, cell_col, radius)


def _iter_anchor_similarities(vectors: pa.Array, anchors: np.ndarray):
    """Yield consecutive row slices and the dot products of their vectors with every anchor."""
    matrix = to_matrix(vectors, anchors.shape[1])
    batch_size = max(1, MAX_BATCH_ELEMENTS // len(anchors))
    for start in range(0, len(matrix), batch_size):
        row_slice = slice(start, start + batch_size)
        yield row_slice, matrix[row_slice] @ anchors.T
