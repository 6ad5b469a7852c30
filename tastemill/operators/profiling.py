"""Exact profiling of the input splits: size, data quality and overlap with the training set."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    broadcast_if_small,
    fill_missing_groups,
    flag_matching_keys,
)
from tastemill.operators.plays import fault
from tastemill.runtime import materialize
from tastemill.sides import PAIR


def profile_splits(raw_plays: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute statistics for each of ``splits``. Rows with a null only count towards ``n_null_rows``."""
    is_valid = fault().isNull()
    user_stats = (
        raw_plays.filter(is_valid)
        .groupBy("split", *PAIR)
        .count()
        .groupBy("split", "user_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("count") > 1).alias("n_repeated_pairs"),
        )
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_users"),
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("n_repeated_pairs").alias("n_repeated_pairs"),
            (F.max("n_rows") / F.sum("n_rows")).alias("top_user_share"),
        )
    )
    value_stats = raw_plays.groupBy("split").agg(
        F.count_if(~is_valid).alias("n_null_rows"),
        F.count_distinct(F.when(is_valid, F.col("track_id"))).alias("n_tracks"),
        F.count_if(is_valid & (F.col("count") <= 0)).alias("n_nonpositive"),
        F.max(F.when(is_valid, F.col("count"))).alias("max_count"),
    )
    count_cols = [
        "n_null_rows",
        "n_rows",
        "n_users",
        "n_tracks",
        "n_pairs",
        "n_repeated_pairs",
        "n_nonpositive",
    ]
    density = F.try_divide(
        "n_pairs", F.col("n_users").cast("double") * F.col("n_tracks")
    )
    report = fill_missing_groups(
        value_stats.join(user_stats, "split", "left"), splits, count_cols
    )
    return report.select(
        "split", *count_cols, "max_count", density.alias("density"), "top_user_share"
    )


def report_overlap(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Count each split's rows by ``status``: leaked from train, warm, or cold-start (user, track or both)."""
    pairs = materialize(held_out.groupBy("split", *PAIR).count())
    leaked = (
        train.select(PAIR)
        .distinct()
        .join(broadcast_if_small(pairs.select(PAIR)), PAIR, "left_semi")
    )
    flagged = flag_matching_keys(pairs, leaked, "has_pair")
    flagged = flag_matching_keys(
        flagged, train.select("user_id").distinct(), "has_user"
    )
    flagged = flag_matching_keys(
        flagged, train.select("track_id").distinct(), "has_track"
    )
    status = (
        F.when(F.col("has_pair"), "leaked")
        .when(F.col("has_user") & F.col("has_track"), "warm")
        .when(F.col("has_track"), "cold_user")
        .when(F.col("has_user"), "cold_track")
        .otherwise("cold_both")
    )
    report = flagged.groupBy("split", status.alias("status")).agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("track_id").alias("n_tracks"),
    )
    return report.withColumn(
        "row_share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    )
