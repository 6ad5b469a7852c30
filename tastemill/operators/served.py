"""Audit and compare the recommendation lists served to users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    fill_missing_groups,
    materialize_distinct_keys,
    lookup_join,
    flag_matching_keys,
)
from tastemill.runtime import materialize
from tastemill.sides import PAIR

# User segments, each with its minimum number of distinct training tracks.
HISTORY_SEGMENTS = (("cold", 0), ("light", 1), ("medium", 20), ("heavy", 100))

# Two average precision scores that agree to this many decimals count as a tie.
TIE_DECIMALS = 12


def with_track_ids(served: DataFrame) -> DataFrame:
    """Replace ``recommendations`` with their ``track_ids`` in stored order; null becomes an empty array."""
    return served.withColumn("track_ids", _track_ids()).drop("recommendations")


def get_latest_lists(served: DataFrame) -> DataFrame:
    """Return the latest list per user and recommender, breaking ties by the highest ``list_id``."""
    key_cols = ["user_id", "recommender"]
    value_cols = [name for name in served.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct("served_at", "list_id"))
    return (
        served.dropna(subset="user_id")
        .groupBy(key_cols)
        .agg(latest.alias("newest"))
        .select(*key_cols, "newest.*")
    )


def with_history_segment(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add a ``segment`` column based on each user's number of distinct training tracks."""
    track_counts = (
        _get_training_pairs(df, train)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_tracks"))
    )
    with_counts = lookup_join(df, track_counts, "user_id", "left")
    segment = F.lit(None)
    for name, min_tracks in HISTORY_SEGMENTS:
        segment = F.when(
            F.coalesce("n_tracks", F.lit(0)) >= min_tracks, name
        ).otherwise(segment)
    return with_counts.select(*df.columns, segment.alias("segment"))


def compare_pairwise(scores: DataFrame) -> DataFrame:
    """Compare each pair of recommenders by ``ap`` on the users that both served.

    ``scores`` has one row per user and recommender, so the self-join yields one row per user and reported pair.
    """
    scores_a = scores.select(
        "user_id",
        F.col("recommender").alias("recommender_a"),
        F.col("ap").alias("ap_a"),
    )
    scores_b = scores.select(
        "user_id",
        F.col("recommender").alias("recommender_b"),
        F.col("ap").alias("ap_b"),
    )
    difference = F.round(F.col("ap_a") - F.col("ap_b"), TIE_DECIMALS)
    return (
        scores_a.join(scores_b, "user_id")
        .filter(F.col("recommender_a") < F.col("recommender_b"))
        .groupBy("recommender_a", "recommender_b")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(difference > 0).alias("n_wins"),
            F.count_if(difference < 0).alias("n_losses"),
            F.count_if(difference == 0).alias("n_ties"),
            F.avg(difference).alias("mean_difference"),
            (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )


def measure_exposure(served: DataFrame, train: DataFrame) -> DataFrame:
    """Compute each recommender's training catalogue coverage, mean popularity and exposure Gini coefficient."""
    catalogue = materialize(
        train.groupBy("track_id").agg(F.count("*").alias("popularity"))
    )
    n_tracks = F.lit(float(catalogue.count()))
    exposures = (
        served.select(
            "recommender", F.explode("recommendations.track_id").alias("track_id")
        )
        .groupBy("recommender", "track_id")
        .agg(F.count("*").alias("exposure"))
    )
    # Tracks with equal exposure have consecutive ranks in the Gini sum, so they can be aggregated together.
    # N entries have fewer than sqrt(2N) distinct exposure values, so each window partition is small.
    exposure_levels = (
        lookup_join(exposures, catalogue, "track_id")
        .groupBy("recommender", "exposure")
        .agg(
            F.count("*").alias("n_level"),
            F.sum("popularity").cast("double").alias("popularity"),
        )
        .withColumn(
            "n_from_top",
            F.sum("n_level").over(
                Window.partitionBy("recommender").orderBy(F.desc("exposure"))
            ),
        )
    )
    exposure = F.col("exposure")
    n_level = F.col("n_level")
    n_entries = F.sum(exposure * n_level)
    gini_weight = n_level * (n_tracks - 2 * F.col("n_from_top") + n_level)
    report = exposure_levels.groupBy("recommender").agg(
        n_entries.alias("n_entries"),
        F.sum(n_level).alias("n_shown"),
        (F.sum(exposure * F.col("popularity")) / n_entries).alias("mean_popularity"),
        (F.sum(exposure * gini_weight) / (n_tracks * n_entries)).alias("gini"),
    )
    return fill_missing_groups(
        report, served.select("recommender").distinct(), ["n_entries", "n_shown"]
    ).select(
        "recommender",
        "n_entries",
        F.try_divide("n_shown", n_tracks).alias("coverage"),
        "mean_popularity",
        "gini",
    )


def audit_lists(served: DataFrame, train: DataFrame) -> DataFrame:
    """Count each list's null, duplicate, unknown and already played entries, and check its sort order."""
    non_null_ids = F.array_compact(_track_ids())
    ratings = F.filter(
        "recommendations.rating", lambda rating: rating.isNotNull() & ~F.isnan(rating)
    )
    list_stats = served.select(
        "list_id",
        F.size(_track_ids()).cast("long").alias("n_entries"),
        (F.size(_track_ids()) - F.size(non_null_ids)).cast("long").alias("n_null"),
        (F.size(non_null_ids) - F.size(F.array_distinct(non_null_ids)))
        .cast("long")
        .alias("n_repeats"),
        ratings.eqNullSafe(F.sort_array(ratings, asc=False)).alias("in_order"),
    )
    entries = served.select(
        "list_id", "user_id", F.explode("recommendations.track_id").alias("track_id")
    )
    entries = flag_matching_keys(
        entries.dropna(subset="track_id"),
        materialize_distinct_keys(train, "track_id"),
        "is_known",
    )
    entries = flag_matching_keys(
        entries, _get_training_pairs(served, train), "is_played"
    )
    overlap_stats = entries.groupBy("list_id").agg(
        F.count_if(~F.col("is_known")).alias("n_unknown"),
        F.count_if("is_played").alias("n_played"),
    )
    return (
        list_stats.join(overlap_stats, "list_id", "left")
        .fillna(0, ["n_unknown", "n_played"])
        .select(
            "list_id",
            "n_entries",
            "n_null",
            "n_repeats",
            "n_unknown",
            "n_played",
            "in_order",
        )
    )


def _get_training_pairs(users: DataFrame, train: DataFrame) -> DataFrame:
    """Return the distinct training pairs of the given users."""
    return lookup_join(
        train.select(PAIR).distinct(),
        materialize_distinct_keys(users, "user_id"),
        "user_id",
        "left_semi",
    )


def _track_ids() -> Column:
    return F.coalesce("recommendations.track_id", F.array())
