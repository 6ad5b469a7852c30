"""Popularity baselines that rank all tracks once and recommend the top tracks to every user.

Excluding a user's played tracks is exact for histories of any length. The ranking is split into
pages and played tracks are aggregated per page, so no row holds more than one page.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    broadcast_if_small,
    materialize_distinct_keys,
    lookup_join,
)
from tastemill.operators.ordering import add_row_number
from tastemill.runtime import materialize
from tastemill.sides import PAIR

PAGE = 1024

# SQL aggregate expression that each baseline uses to score a track.
BASELINE_SCORE_EXPRS = {
    "popularity": "count(*)",
    "plays": "sum(count)",
    "bias": "avg(count)",
}


@dataclass(frozen=True)
class PopularityRankings:
    """Track rankings with columns ``baseline``, ``track_id``, ``score`` and the zero-based rank ``place``."""

    baselines: tuple[str, ...]
    places: DataFrame

    def recommend(
        self, users: DataFrame, k: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` tracks per baseline and user, omitting the user-track pairs in ``exclude``.

        The result has columns ``baseline``, ``user_id``, ``pos`` (one-based), ``track_id`` and ``score``.
        """
        users = users.select("user_id").distinct()
        first_ranks = users.select(
            F.explode(F.lit(list(self.baselines))).alias("baseline"),
            "user_id",
            F.lit(0).alias("place"),
        )
        # Each page also covers the pages with no played tracks between it and the user's next page.
        start, skipped = F.col("start"), F.col("skipped")
        end = F.least(k - 1 + skipped + F.size("played"), F.col("next_start") - 1)
        unplayed_ranks = F.slice(F.array_except(F.sequence(start, end), "played"), 1, k)
        recommendations = (
            self._pages(first_ranks, users, k, exclude)
            .filter(start - skipped < k)
            .select(
                "baseline",
                "user_id",
                "start",
                "skipped",
                F.posexplode(unplayed_ranks).alias("offset", "place"),
            )
            .withColumn("pos", (start - skipped + F.col("offset") + 1).cast("int"))
            .filter(F.col("pos") <= k)
        )
        with_tracks = lookup_join(recommendations, self.places, ["baseline", "place"])
        return with_tracks.select("baseline", "user_id", "pos", "track_id", "score")

    def find_hits(
        self, held_out: DataFrame, k: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return ``hits`` and ``n_truth`` per baseline and held-out user, without building recommendation lists.

        A held-out track's position is its overall rank minus the number of excluded tracks ranked above it.
        """
        ground_truth = held_out.select(PAIR).distinct()
        target_ranks = lookup_join(ground_truth, self.places, "track_id").select(
            "baseline", "user_id", "place"
        )

        def to_position(rank):
            return (
                rank
                + 1
                - F.col("skipped")
                - F.size(F.filter("played", lambda played_rank: played_rank < rank))
            )

        positions = F.transform(F.array_except("wanted", "played"), to_position)
        top_k_positions = F.when(
            F.col("start") - F.col("skipped") < k,
            F.filter(positions, lambda pos: pos <= k),
        )
        hits = (
            self._pages(target_ranks, held_out, k, exclude)
            .groupBy("baseline", "user_id")
            .agg(F.sort_array(F.flatten(F.collect_list(top_k_positions))).alias("hits"))
        )
        return (
            ground_truth.groupBy("user_id")
            .agg(F.count("*").alias("n_truth"))
            .withColumn("baseline", F.explode(F.lit(list(self.baselines))))
            .join(hits, ["baseline", "user_id"], "left")
            .withColumn("hits", F.coalesce("hits", F.array()))
        )

    def _pages(
        self, wanted: DataFrame, users: DataFrame, k: int, exclude: DataFrame | None
    ) -> DataFrame:
        """Group ``wanted`` and ``played`` ranks by page; ``skipped`` counts played tracks on earlier pages."""
        ranks = wanted.withColumn("is_played", F.lit(False))
        if exclude is None:
            ranks = ranks.filter(F.col("place") < k)
        else:
            excluded = lookup_join(
                exclude.select(PAIR),
                materialize_distinct_keys(users, "user_id"),
                "user_id",
                "left_semi",
            )
            pairs = materialize(excluded.distinct())
            # A recommended track's rank is bounded by k plus the user's number of excluded tracks.
            counts = (
                users.select("user_id")
                .distinct()
                .join(pairs.groupBy("user_id").count(), "user_id", "left")
            )
            limits = counts.select(
                "user_id", (k + F.coalesce("count", F.lit(0))).alias("reach")
            )
            played = lookup_join(pairs, self.places, "track_id").select(
                *wanted.columns, F.lit(True).alias("is_played")
            )
            ranks = lookup_join(ranks.unionByName(played), limits, "user_id").filter(
                F.col("place") < F.col("reach")
            )
        rank = F.col("place").cast("long")
        is_played = F.col("is_played")
        page_window = Window.partitionBy("baseline", "user_id").orderBy("start")
        return (
            ranks.groupBy(
                "baseline", "user_id", (F.floor(rank / PAGE) * PAGE).alias("start")
            )
            .agg(
                F.collect_set(F.when(is_played, rank)).alias("played"),
                F.collect_set(F.when(~is_played, rank)).alias("wanted"),
            )
            .withColumns(
                {
                    "skipped": F.sum(F.size("played")).over(page_window)
                    - F.size("played"),
                    "next_start": F.lead("start").over(page_window),
                }
            )
        )


def fit_charts(
    plays: DataFrame, baselines: tuple[str, ...] = ("popularity",)
) -> PopularityRankings:
    """Rank the tracks in ``plays`` for each baseline by descending score, breaking ties by ascending id."""
    score_exprs = [
        F.expr(BASELINE_SCORE_EXPRS[name]).cast("double").alias(name)
        for name in baselines
    ]
    scores = (
        plays.groupBy("track_id")
        .agg(*score_exprs)
        .unpivot("track_id", list(baselines), "baseline", "score")
    )
    rankings = add_row_number(
        scores, [F.desc("score"), "track_id"], "place", ["baseline"]
    )
    return PopularityRankings(baselines, broadcast_if_small(rankings))


def describe_popularity(plays: DataFrame) -> DataFrame:
    """Return each track's row, listener and play counts, and the share of rows at or above its score."""
    track_stats = materialize(
        plays.groupBy("track_id").agg(
            F.count("*").alias("score"),
            F.count_distinct("user_id").alias("n_listeners"),
            F.sum("count").alias("n_plays"),
        )
    )
    # Compute the cumulative sum over distinct scores, partitioned into power-of-two bands.
    # Only the band totals, 64 at most, are collected to the driver.
    hist = (
        track_stats.groupBy("score")
        .agg(F.sum("score").alias("n_rows"))
        .withColumn("band", F.length(F.bin("score")))
    )
    band_totals = np.zeros(65, dtype=np.int64)
    for band, n_rows in hist.groupBy("band").sum("n_rows").collect():
        band_totals[band] = n_rows
    band_offset = F.lit(band_totals.sum() - band_totals.cumsum())[F.col("band")]
    band_cumsum = F.sum("n_rows").over(
        Window.partitionBy("band").orderBy(F.desc("score"))
    )
    shares = hist.select(
        "score",
        ((band_offset + band_cumsum) / int(band_totals.sum())).alias("head_share"),
    )
    return lookup_join(track_stats, shares, "score").select(
        *track_stats.columns, "head_share"
    )
