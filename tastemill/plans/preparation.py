"""Jobs that load, sample, filter and update play counts."""

from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import SAMPLE_FRACTION, SEED
from tastemill.operators.evaluation import build_ground_truth
from tastemill.operators.plays import (
    count_logged_plays,
    drop_cold_rows,
    to_interactions,
)
from tastemill.operators.sampling import sample_pairs, sample_rows, split_pairs
from tastemill.runtime import resolve_output_folder
from tastemill.sources.outputs import replace_table
from tastemill.sources.play_counts import PlayCountTable
from tastemill.sources.tables import HELD_OUT_SPLITS, Tables


def load_interactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all splits into one (user, item, rating) table and quarantine invalid rows.

    Valid rows go to ``accepted``, partitioned by split; rows with a null go to ``quarantine`` with the
    reason in ``fault``. Both are plain Parquet tables, overwritten on rerun. Returns their union.
    """
    folder = resolve_output_folder(spark, output, "interactions")
    interactions = to_interactions(Tables(spark, data_dir).delivered_splits())
    accepted = replace_table(
        interactions.filter("fault is null").drop("fault"),
        folder,
        "accepted",
        ["split"],
    )
    quarantine = replace_table(
        interactions.filter("fault is not null"), folder, "quarantine"
    )
    return accepted.unionByName(quarantine, allowMissingColumns=True)


def sample_train_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Return a seeded sample of the raw training rows for quick experiments."""
    return sample_rows(Tables(spark, data_dir).read("plays_train"), fraction, seed)


def sample_train_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of training pairs that is stable across clusters and as data is added."""
    return sample_pairs(Tables(spark, data_dir).plays("train"), fraction, seed)


def split_play_log(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_share: float = 0.1,
    test_share: float = 0.1,
    seed: int = SEED
) -> DataFrame:
    """Aggregate the play log into play counts and split them into train, validation and test.

    This is the entry point for data that is not pre-split. A pair's assignment is stable as the log grows.
    """
    counts = count_logged_plays(Tables(spark, data_dir).read("play_log"))
    return split_pairs(counts, validation_share, test_share, seed)


def cold_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cold-start rows, which a model fitted on train cannot score, from validation and test."""
    tables = Tables(spark, data_dir)
    return drop_cold_rows(tables.splits(HELD_OUT_SPLITS), tables.plays("train"))


def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth tracks per held-out split and user, ordered by descending play count."""
    truth = build_ground_truth(Tables(spark, data_dir).splits(HELD_OUT_SPLITS), "split")
    return truth.select(
        "split",
        "user_id",
        F.col("truth").alias("track_ids"),
        F.size("truth").alias("n_tracks"),
    )


def merge_play_counts(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Incrementally merge the play log into a play count table initialised from the training split.

    Days with unmerged plays are committed in up to ``n_batches`` batches, so an interruption loses at most one
    batch and a rerun resumes from the last commit. The log may end mid-day; a later run merges the rest.
    """
    tables = Tables(spark, data_dir)
    play_log = tables.read("play_log")
    count_table = PlayCountTable(
        spark, resolve_output_folder(spark, output, "play-counts")
    )
    count_table.start(tables.plays("train"))
    pending_days = count_table.pending_days(play_log)
    for days in batched(pending_days, max(1, ceil(len(pending_days) / n_batches))):
        count_table.merge_days(play_log, days)
    return count_table.read()
