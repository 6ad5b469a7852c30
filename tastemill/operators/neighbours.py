"""Nearest-neighbour search by cosine similarity within one set of vectors.

Similarities are rounded before comparison, so vectors with the same direction tie and are ordered
by id. Self-matches are excluded, as are zero vectors, which have no direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import DECIMALS
from tastemill.functions.vectors import divide_vector, squared_norm
from tastemill.operators.cells import DirectionCells
from tastemill.operators.joins import semi_join
from tastemill.operators.ordering import top_n_per_group
from tastemill.operators.search import (
    VectorIndex,
    update_matches,
    kth_score,
    build_top_k_scorer,
    merge_matches,
)
from tastemill.operators.tiles import TileGrid
from tastemill.runtime import repartition_evenly, materialize


def nearest_neighbours(
    vectors: DataFrame,
    rank: int,
    k: int,
    wanted: DataFrame | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Return the ``k`` nearest ``matches`` of every vector, or only of those whose ``id`` is in ``wanted``.

    Each query searches its own direction cell first, then probes only the cells closer than its k-th
    neighbour so far, which gives exact results. A ``reach`` below 1 makes the search approximate: it
    shrinks the radius to skip the many cells that barely overlap it and rarely contain a neighbour.
    """
    index = VectorIndex(_normalise_vectors(vectors, rank), rank)
    if reach >= 1 and index.is_one_block:
        top_matches = index.top_k(
            _filter_by_ids(index.vectors, wanted), k + 1, decimals=DECIMALS
        )
    else:
        top_matches = _search_by_cells(index, k + 1, wanted, reach)
    non_self_matches = F.filter("matches", lambda match: match.id != F.col("id"))
    return top_matches.withColumn("matches", F.slice(non_self_matches, 1, k))


def _search_by_cells(
    index: VectorIndex, k: int, wanted: DataFrame | None, reach: float
) -> DataFrame:
    cells = DirectionCells(index.vectors, index.rank, index.n_rows)
    assigned_vectors = materialize(
        repartition_evenly(index.vectors, "id").withColumn(
            "cell", cells.home("features")
        )
    )
    # Ties are broken by ascending id, so only the first k of any set of identical vectors can be returned.
    candidates = materialize(top_n_per_group(assigned_vectors, "features", ["id"], k))

    def search(queries: DataFrame, *passthrough_cols: str) -> DataFrame:
        tiles = TileGrid(queries, candidates, index.rank, index.block_rows)
        top_matches = tiles.score(
            *build_top_k_scorer(queries, k, passthrough_cols, DECIMALS)
        )
        return merge_matches(top_matches, k) if tiles.splits_candidates else top_matches

    rounding_tolerance = 2 * 10.0**-DECIMALS if reach >= 1 else 0.0
    radius = reach * F.sqrt(2 - 2 * kth_score(k) + rounding_tolerance)
    own_cell_matches = materialize(
        search(
            _filter_by_ids(assigned_vectors, wanted), "id", "features", "cell"
        ).withColumn("nearby", cells.others_within("features", "cell", radius))
    )
    cell_probes = own_cell_matches.select(
        "id", "features", kth_score(k).alias("floor"), F.explode("nearby").alias("cell")
    )
    return update_matches(own_cell_matches, search(cell_probes, "id"), k)


def _normalise_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    nonzero_vectors = vectors.withColumn(
        "length", F.sqrt(squared_norm("features", rank))
    ).filter("length > 0")
    return nonzero_vectors.select(
        "id", divide_vector("features", "length", rank).alias("features")
    )


def _filter_by_ids(vectors: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return vectors if wanted is None else materialize(semi_join(vectors, wanted, "id"))
