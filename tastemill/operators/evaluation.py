"""Evaluate ranked recommendations and predicted play counts against held-out plays.

Recommendations can come from any model, as rows of ``user_id`` and ``track_ids`` in rank order. Each
list is reduced to its hit positions, from which all ranking metrics are computed in one aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions import ranking
from tastemill.functions.signatures import hash_to_bit, may_contain, build_signature
from tastemill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    flag_matching_keys,
)
from tastemill.operators.plays import pair_totals
from tastemill.runtime import materialize
from tastemill.sides import PAIR


def build_ground_truth(held_out: DataFrame, *by: str) -> DataFrame:
    """Collect each user's held-out tracks into ``truth``, by descending play count, then ascending id.

    Duplicate pairs are summed first, so the array length is bounded by the catalogue size. The metrics
    below are computed without building these arrays.
    """
    entries = F.sort_array(F.collect_list(F.struct(-F.col("count"), "track_id")))
    return (
        pair_totals(held_out, *by)
        .groupBy(*by, "user_id")
        .agg(entries["track_id"].alias("truth"))
    )


def join_ground_truth(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Join each user's ``truth`` to their recommendations, dropping users without held-out plays."""
    return lookup_join(recommendations, build_ground_truth(held_out), "user_id")


@dataclass(frozen=True)
class Truth:
    """Ground truth for ranking evaluation, derived from held-out plays.

    ``pairs`` holds the distinct user-track pairs. ``users`` holds each user's track count ``n_truth`` and a
    ``signature`` of their tracks. Both are computed per group of the ``by`` columns, such as a split.
    """

    pairs: DataFrame
    users: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def of(cls, held_out: DataFrame, *by: str) -> "Truth":
        """Build the ground truth lazily, as part of the query that uses it."""
        return cls._of_pairs(held_out.select(*by, *PAIR).distinct(), by)

    @classmethod
    def prepare(cls, held_out: DataFrame, *by: str) -> "Truth":
        """Materialize the ground truth for reuse across evaluations, scanning the held-out plays once."""
        truth = cls._of_pairs(materialize(held_out.select(*by, *PAIR).distinct()), by)
        pairs, users = (
            broadcast_if_small(df, is_repeated=True)
            for df in (truth.pairs, materialize(truth.users))
        )
        return cls(pairs, users, by)

    @classmethod
    def _of_pairs(cls, pairs: DataFrame, by: tuple[str, ...]) -> "Truth":
        by_user = pairs.withColumn("bit", hash_to_bit("track_id")).groupBy(
            *by, "user_id"
        )
        return cls(
            pairs,
            by_user.agg(
                F.count("*").alias("n_truth"), build_signature("bit").alias("signature")
            ),
            by,
        )

    def find_hits(self, recommendations: DataFrame) -> DataFrame:
        """Compute ``hits``, ``hit_tracks`` and ``n_truth`` for each list whose user has held-out plays.

        The columns other than ``track_ids`` must uniquely identify a list. Null entries count as misses,
        each occurrence of a duplicate track can be a hit, and a null list is treated as empty.

        Joining on both user and track spreads a heavy user's rows across all tasks. Nearly all entries
        are misses, and the user's signature filters out most of them before the join.
        """
        list_key = [
            *(name for name in recommendations.columns if name != "track_ids"),
            *self.by,
            "n_truth",
        ]
        # Always keep the first entry, so lists without hits are retained without recomputing the input.
        is_first = F.coalesce("offset", F.lit(0)) == 0
        entries = (
            lookup_join(recommendations, self.users, "user_id")
            .select(
                *list_key,
                "signature",
                F.posexplode_outer("track_ids").alias("offset", "track_id")
            )
            .filter(is_first | may_contain("signature", "track_id"))
        )
        hit = F.when(
            F.col("is_hit"), F.struct((F.col("offset") + 1).alias("pos"), "track_id")
        )
        return (
            flag_matching_keys(entries, self.pairs, "is_hit")
            .filter(is_first | F.col("is_hit"))
            .groupBy(list_key)
            .agg(F.sort_array(F.collect_list(hit)).alias("found"))
            .select(
                *list_key,
                F.col("found.pos").alias("hits"),
                F.col("found.track_id").alias("hit_tracks")
            )
        )

    def assign_hits(self, user_hits: DataFrame) -> DataFrame:
        """Split each user's ``hits`` and ``hit_tracks`` over all ``pairs`` into per-group ``hits`` and ``n_truth``."""
        list_key = ["user_id", *self.by, "n_truth"]
        joined = lookup_join(user_hits, self.users, "user_id")
        if not self.by:
            return joined.select(*list_key, "hits")
        entries = joined.select(
            *list_key, F.inline_outer(F.arrays_zip("hits", "hit_tracks"))
        )
        flagged = flag_matching_keys(
            entries.toDF(*list_key, "pos", "track_id"), self.pairs, "is_hit"
        )
        hits = F.sort_array(F.collect_list(F.when(F.col("is_hit"), F.col("pos"))))
        return flagged.groupBy(list_key).agg(hits.alias("hits"))


def find_hits(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Find hits for a one-off evaluation, without materializing the ground truth; see :meth:`Truth.find_hits`."""
    return Truth.of(held_out).find_hits(recommendations)


def score_hits(hits: DataFrame, k: int) -> DataFrame:
    """Add ``ap`` (average precision over the full list), ``precision_at_k`` and ``ndcg_at_k`` for each list."""
    positions = F.col("hits")
    n_truth = F.col("n_truth")
    return hits.withColumns(
        {
            "ap": ranking.average_precision(positions, n_truth),
            "precision_at_k": ranking.precision_at(positions, F.lit(k)),
            "ndcg_at_k": ranking.ndcg_at(positions, n_truth, F.lit(k)),
        }
    )


def summarise_ranking(hits: DataFrame, k: int, *by: str) -> DataFrame:
    """Compute ``n_users``, ``mean_ap``, ``mean_precision`` and ``mean_ndcg`` from one list per user."""
    return (
        score_hits(hits, k)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_users"),
            F.avg("ap").alias("mean_ap"),
            F.avg("precision_at_k").alias("mean_precision"),
            F.avg("ndcg_at_k").alias("mean_ndcg"),
        )
    )


def summarise_cutoffs(hits: DataFrame, cutoffs: tuple[int, ...], *by: str) -> DataFrame:
    """Average precision, recall, hit rate and NDCG at each cut-off ``k``."""
    positions = F.col("hits")
    n_truth = F.col("n_truth")
    k = F.col("k")
    return (
        hits.withColumn("k", F.explode(F.lit(sorted(set(cutoffs)))))
        .groupBy(*by, "k")
        .agg(
            F.count("*").alias("n_users"),
            F.avg(ranking.precision_at(positions, k)).alias("mean_precision"),
            F.avg(ranking.recall_at(positions, F.col("hit_tracks"), n_truth, k)).alias(
                "mean_recall"
            ),
            F.avg(ranking.hit_at(positions, k)).alias("hit_rate"),
            F.avg(ranking.ndcg_at(positions, n_truth, k)).alias("mean_ndcg"),
        )
    )


def compute_user_errors(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute per-user errors of ``prediction`` against ``count``; null predictions only add to ``n_rows``."""
    actual = F.when(F.col("prediction").isNotNull(), F.col("count").cast("double"))
    error = actual - F.col("prediction")
    user_totals = predictions.groupBy(*by, "user_id").agg(
        F.count("*").alias("n_rows"),
        F.count("prediction").alias("n_scored"),
        F.sum(error * error).alias("squared_error"),
        F.sum(actual * actual).alias("squared_count"),
    )
    return user_totals.withColumn(
        "rmse", _root_mean(F.col("squared_error"), F.col("n_scored"))
    )


def summarise_errors(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute the RMSE over all scored rows, the mean per-user RMSE and the RMSE of an all-zero baseline."""
    n_scored = F.sum("n_scored")
    return (
        compute_user_errors(predictions, *by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(n_scored, F.lit(0)).alias("n_scored"),
            F.count("*").alias("n_users"),
            _root_mean(F.sum("squared_error"), n_scored).alias("rmse"),
            F.avg("rmse").alias("mean_user_rmse"),
            _root_mean(F.sum("squared_count"), n_scored).alias("zero_rmse"),
        )
    )


def _root_mean(total: Column, n: Column) -> Column:
    return F.sqrt(F.try_divide(total, n))
