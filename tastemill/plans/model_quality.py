"""Jobs that evaluate the stored model without retraining it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LONG_LIST_K, REG
from tastemill.operators.evaluation import Truth, summarise_errors
from tastemill.operators.joins import fill_missing_groups, semi_join
from tastemill.operators.sampling import sample_exactly
from tastemill.operators.trials import measure_ranking
from tastemill.runtime import labels, materialize
from tastemill.sides import USER
from tastemill.sources.models import load_model
from tastemill.sources.tables import HELD_OUT_SPLITS, Tables


def stored_model_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's RMSE on held-out play counts, alongside a baseline that predicts zero."""
    tables = Tables(spark, data_dir)
    errors = summarise_errors(
        load_model(tables, model_dir).predict_or_mark(tables.splits(HELD_OUT_SPLITS)),
        "split",
    )
    report = fill_missing_groups(
        errors, labels(spark, "split", HELD_OUT_SPLITS), ["n_rows", "n_scored"]
    )
    n_dropped = (F.col("n_rows") - F.col("n_scored")).alias("n_dropped")
    return report.select(
        "split", "n_scored", n_dropped, "rmse", "mean_user_rmse", "zero_rmse"
    )


def stored_model_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K
) -> DataFrame:
    """Compute the stored model's ranking metrics and cold-start user counts on validation and test."""
    tables = Tables(spark, data_dir)
    model = load_model(tables, model_dir)
    truth = Truth.prepare(tables.splits(HELD_OUT_SPLITS), "split")
    cold_user_counts = (
        model.unknown(truth.users, USER)
        .groupBy("split")
        .agg(F.count("*").alias("n_cold_users"))
    )
    metrics = measure_ranking(model, truth, k).join(cold_user_counts, "split", "full")
    report = fill_missing_groups(
        metrics, labels(spark, "split", HELD_OUT_SPLITS), ["n_users", "n_cold_users"]
    )
    return report.select(
        "split", "n_users", "n_cold_users", "mean_ap", "mean_precision", "mean_ndcg"
    )


def approx_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K,
    sample_size: int = 2000
) -> DataFrame:
    """Estimate the stored model's test metrics from a fixed-size random sample of users."""
    tables = Tables(spark, data_dir)
    model = load_model(tables, model_dir)
    test = tables.plays("test")
    users = materialize(semi_join(model.users.select("user_id"), test, "user_id"))
    n_users = users.count()
    sampled_plays = materialize(
        semi_join(
            test, sample_exactly(users, "user_id", sample_size, n_users), "user_id"
        )
    )
    estimates = measure_ranking(model, Truth.of(sampled_plays), k).withColumnRenamed(
        "n_users", "n_sampled"
    )
    return estimates.select(F.lit(n_users).cast("long").alias("n_users"), "*")


def stored_model_percentile_rank(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the catalogue-wide percentile rank of each user's validation tracks; 0 is best, 0.5 is random."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).percentile_ranks(tables.plays("validation"))


def stored_model_training_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    reg: float = REG
) -> DataFrame:
    """Compute the stored model's ALS loss on the current training plays."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).loss(tables.plays("train"), reg)
