"""Explain each recommendation by the played track that contributes most to its score.

A user's vector is ``W @ sum(target * y)`` over their played tracks, where W is the inverse of the left-hand
side of their normal equations. The score of a track z therefore decomposes into one term per played track,
``z.T @ W @ y * target`` (Hu, Koren and Volinsky, 2008).
"""

from contextlib import closing
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.defaults import DECIMALS, REG
from tastemill.functions.normal_equations import NormalEquations
from tastemill.functions.reasons import explain_histories
from tastemill.functions.vectors import dot
from tastemill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    estimate_table_bytes,
)
from tastemill.operators.least_squares import (
    Histories,
    aggregate_evidence,
    gram_matrix,
    solve_sums,
)
from tastemill.operators.search import VectorIndex, one_row_per_match
from tastemill.runtime import materialize
from tastemill.sides import PAIR

EXPLANATION_SCHEMA = "pos int, track_id string, score double, because_track_id string, contribution double"


def recommend_with_explanations(
    plays: DataFrame, tracks: DataFrame, rank: int, k: int, reg: float = REG
) -> DataFrame:
    """Fit user vectors from ``plays`` with fixed track vectors and recommend the top ``k`` unplayed tracks.

    Returns ``user_id``, ``pos``, ``track_id``, ``score``, ``because_track_id`` and its ``contribution``.
    Plays of tracks without a vector are ignored, and users without a positive play count are omitted.
    Scores and contributions are rounded before comparison; ties are broken by ascending id.
    """
    n_bytes = estimate_table_bytes(tracks)
    gram = gram_matrix(tracks, rank)
    vectors = broadcast_if_small(tracks.toDF("other", "vector"), n_bytes)
    pairs = aggregate_evidence(plays, PAIR, F.col("count")).withColumnsRenamed(
        {"user_id": "id", "track_id": "other"}
    )
    evidence = materialize(lookup_join(pairs, vectors, "other", "left_semi"))
    if not fits_broadcast(n_bytes, is_repeated=True):
        return _explain_by_joins(evidence, tracks, n_bytes, gram, k, reg)

    # With the catalogue broadcast, each unsliced history can be explained within a single task.
    explain = partial(explain_histories, equations=NormalEquations(gram, reg), k=k)
    schema = StructType(
        [plays.schema["user_id"], *StructType.fromDDL(EXPLANATION_SCHEMA)]
    )
    with closing(Histories(evidence, rank)) as histories:
        explanations = histories.map_whole(explain, tracks, rank, schema)
        if not histories.has_slices:
            return explanations
        return explanations.unionByName(
            _explain_by_joins(
                histories.sliced_evidence(), tracks, n_bytes, gram, k, reg
            )
        )


def _explain_by_joins(
    evidence: DataFrame,
    tracks: DataFrame,
    n_bytes: int,
    gram: np.ndarray,
    k: int,
    reg: float,
) -> DataFrame:
    """Explain recommendations by joining them to played tracks; supports histories and catalogues of any size."""
    rank = len(gram)
    vectors = broadcast_if_small(tracks.toDF("other", "vector"), n_bytes)
    with closing(Histories(evidence, rank)) as histories:
        sums = histories.sums(tracks, rank, n_bytes).filter("n_positive > 0")

    top_matches = VectorIndex(tracks, rank).top_k(
        solve_sums(sums, gram, reg), k, evidence, DECIMALS
    )
    recommendations = lookup_join(
        one_row_per_match(top_matches, "id", "other"), vectors, "other"
    ).join(sums, "id")
    # Solving the user's equations with a recommended track's vector z as the right-hand side gives Wz.
    rhs_columns = {
        "id": F.struct(
            F.col("id").alias("user_id"),
            "pos",
            F.col("other").alias("track_id"),
            "score",
        ),
        "features": F.concat(F.slice("features", 1, rank * rank), "vector"),
    }
    weighted_vectors = solve_sums(
        recommendations.withColumns(rhs_columns), gram, reg
    ).select("id.*", "features")

    played = lookup_join(
        evidence.filter("n_positive > 0"), vectors, "other"
    ).withColumnRenamed("id", "user_id")
    contribution = F.round(dot("features", "vector", rank) * F.col("target"), DECIMALS)
    return (
        lookup_join(played, weighted_vectors, "user_id")
        .groupBy("user_id", "pos", "track_id", "score")
        .agg(F.min(F.struct((-contribution).alias("loss"), "other")).alias("best"))
        .withColumns(
            {
                "because_track_id": F.col("best.other"),
                "contribution": 0.0 - F.col("best.loss"),
            }
        )
        .drop("best")
    )
