"""Approximate top-k search: queries of similar direction are scored only against a shared shortlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.operators.cells import DirectionCells
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.operators.ordering import top_n_per_group
from tastemill.operators.search import VectorIndex, build_top_k_scorer, merge_matches
from tastemill.operators.tiles import TileGrid
from tastemill.runtime import materialize

RECALL = 0.95
PILOTS_PER_CELL = 32

# Maximum fraction of queries with recall below 0.75, enforced in addition to the mean recall target.
MAX_LOW_RECALL_FRACTION = 0.02


def approximate_top_k(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    target_recall: float = RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Return ``k`` matches per query with exact scores, aiming for a mean recall of ``target_recall``.

    Queries are clustered into cells by direction. Each cell's shortlist is the union of the exact search
    results of a few randomly sampled pilot queries. A candidate retrieved by only one pilot would have
    been missed had that query not been sampled, which gives a leave-one-out estimate of recall. The search
    depth doubles until the estimate meets the target, regardless of the data distribution.
    """
    cells = DirectionCells(queries, index.rank, queries.count(), seed)
    clustered_queries = materialize(queries.withColumn("cell", cells.home("features")))
    pilot_queries = materialize(_sample_pilot_queries(clustered_queries, seed))

    depth = k
    votes = _count_votes(pilot_queries, index, depth)
    while depth < index.n_rows and not _meets_recall_target(
        votes, pilot_queries, k, target_recall
    ):
        depth *= 2
        votes = _count_votes(pilot_queries, index, depth)

    candidate_ids = broadcast_if_small(
        votes.select("cell", F.col("candidate").alias("id"))
    )
    shortlists = materialize(lookup_join(candidate_ids, index.vectors, "id"))
    tiles = TileGrid(clustered_queries, shortlists, index.rank, index.block_rows)
    results = tiles.score(*build_top_k_scorer(clustered_queries, k, ("id",)))
    return merge_matches(results, k) if tiles.splits_candidates else results


def _sample_pilot_queries(queries: DataFrame, seed: int) -> DataFrame:
    """Sample pilot queries per cell; ``stands_for`` is the number of unsampled queries each one represents."""
    sampled = top_n_per_group(
        queries,
        "cell",
        [F.xxhash64(F.lit(f"pilot{seed}"), "id"), "id"],
        PILOTS_PER_CELL,
    )
    weight = F.greatest(F.count("*") / PILOTS_PER_CELL - 1, F.lit(0.0))
    return sampled.join(queries.groupBy("cell").agg(weight.alias("stands_for")), "cell")


def _count_votes(pilot_queries: DataFrame, index: VectorIndex, depth: int) -> DataFrame:
    """Count the pilot queries that retrieve each candidate per cell, with its best offset and one query's id hash."""
    results = index.top_k(pilot_queries, depth).join(
        pilot_queries.select("id", "cell"), "id", "left"
    )
    matches = results.select(
        "cell", "id", F.posexplode("matches.id").alias("offset", "candidate")
    )
    return materialize(
        matches.groupBy("cell", "candidate").agg(
            F.count("*").alias("n_votes"),
            F.min("offset").alias("offset"),
            F.min(F.xxhash64("id")).alias("voter"),
        )
    )


def _meets_recall_target(
    votes: DataFrame, pilot_queries: DataFrame, k: int, target_recall: float
) -> bool:
    miss_counts = (
        votes.filter((F.col("n_votes") == 1) & (F.col("offset") < k))
        .groupBy("voter")
        .count()
    )
    miss_rate = F.coalesce("count", F.lit(0)) / k
    weight = F.col("stands_for")
    n_queries = F.sum(weight + 1)
    mean_miss_rate, low_recall_fraction = (
        pilot_queries.withColumn("voter", F.xxhash64("id"))
        .join(miss_counts, "voter", "left")
        .agg(
            F.sum(weight * miss_rate) / n_queries,
            F.sum(F.when(miss_rate > 0.25, weight)) / n_queries,
        )
        .first()
    )
    return (mean_miss_rate or 0) <= 1 - target_recall and (
        low_recall_fraction or 0
    ) <= MAX_LOW_RECALL_FRACTION
