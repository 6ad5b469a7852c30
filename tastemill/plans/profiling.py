"""Jobs that profile the input data before training."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.profiling import profile_splits, report_overlap
from tastemill.operators.sketches import (
    estimate_heavy_ids,
    estimate_matrix_size,
    estimate_quantiles,
)
from tastemill.runtime import labels
from tastemill.sources.tables import HELD_OUT_SPLITS, SPLITS, Tables


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size, sparsity, invalid values, duplicate pairs and most active user."""
    return profile_splits(
        Tables(spark, data_dir).delivered_splits(), labels(spark, "split", SPLITS)
    )


def split_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold-start data and leakage in each held-out split, relative to the training split."""
    tables = Tables(spark, data_dir)
    return report_overlap(tables.splits(HELD_OUT_SPLITS), tables.plays("train"))


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, tracks and pairs per split and overall, to size a training run."""
    return estimate_matrix_size(Tables(spark, data_dir).splits(), SPLITS)


def approx_play_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    probabilities: tuple[float, ...] = (0.1, 0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Estimate quantiles of play counts, history lengths and track popularity in the training split."""
    return estimate_quantiles(Tables(spark, data_dir).plays("train"), probabilities)


def approx_heavy_ids(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters in a single pass: users and tracks with at least ``share`` of the training rows."""
    return estimate_heavy_ids(Tables(spark, data_dir).plays("train"), share)
