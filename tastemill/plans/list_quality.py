"""Jobs that evaluate served recommendation lists, mostly against the validation split.

Comparisons between recommenders use only the latest list per user and recommender.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LONG_LIST_K
from tastemill.operators.bootstrap import bootstrap_means
from tastemill.operators.evaluation import (
    summarise_cutoffs,
    find_hits,
    join_ground_truth,
    summarise_ranking,
    score_hits,
)
from tastemill.operators.joins import fill_missing_groups
from tastemill.operators.served import (
    audit_lists,
    compare_pairwise,
    get_latest_lists,
    measure_exposure,
    with_history_segment,
    with_track_ids,
)
from tastemill.runtime import materialize
from tastemill.sources.tables import Tables


def ranking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served list to its user's validation tracks, ordered by descending play count."""
    tables = Tables(spark, data_dir)
    joined = join_ground_truth(
        with_track_ids(tables.read("served_lists")), tables.plays("validation")
    )
    return joined.select(
        "list_id", "user_id", F.col("track_ids").alias("predicted"), "truth"
    )


def list_ranking_metrics(
    spark: SparkSession, data_dir: str, *, k: int = LONG_LIST_K
) -> DataFrame:
    """Compute average precision, precision and NDCG for each list served to a validation user."""
    tables = Tables(spark, data_dir)
    lists = with_track_ids(tables.read("served_lists")).select(
        "list_id", "user_id", "track_ids"
    )
    scores = score_hits(find_hits(lists, tables.plays("validation")), k)
    n_hits = F.size("hits").cast("long").alias("n_hits")
    return scores.select(
        "list_id", "n_truth", n_hits, "ap", "precision_at_k", "ndcg_at_k"
    )


def recommender_ranking_metrics(
    spark: SparkSession, data_dir: str, *, k: int = LONG_LIST_K
) -> DataFrame:
    """Compute each recommender's ranking metrics over its served users; ``mean_ap_all`` scores unserved users as 0."""
    tables = Tables(spark, data_dir)
    n_validation_users = tables.plays("validation").select("user_id").distinct().count()
    recommenders = tables.read("served_lists").select("recommender").distinct()
    report = fill_missing_groups(
        summarise_ranking(_find_latest_hits(tables), k, "recommender"),
        recommenders,
        ["n_users"],
    )
    total_ap = F.coalesce(F.col("mean_ap") * F.col("n_users"), F.lit(0.0))
    return report.select(
        "recommender",
        "n_users",
        (n_validation_users - F.col("n_users")).alias("n_unserved"),
        "mean_ap",
        "mean_precision",
        "mean_ndcg",
        F.try_divide(total_ap, F.lit(n_validation_users)).alias("mean_ap_all"),
    )


def ranking_metrics_by_cutoff(
    spark: SparkSession, data_dir: str, *, cutoffs: tuple[int, ...] = (1, 10, 100, 500)
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG per recommender at each cutoff."""
    return summarise_cutoffs(
        _find_latest_hits(Tables(spark, data_dir)), cutoffs, "recommender"
    )


def ranking_metrics_by_history(
    spark: SparkSession, data_dir: str, *, k: int = LONG_LIST_K
) -> DataFrame:
    """Compute ranking metrics per recommender and user history segment (cold, light, medium, heavy)."""
    tables = Tables(spark, data_dir)
    hits = with_history_segment(
        materialize(_find_latest_hits(tables)), tables.plays("train")
    )
    return summarise_ranking(hits, k, "recommender", "segment").drop("mean_precision")


def recommender_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of recommenders by average precision on the users both served."""
    return compare_pairwise(
        materialize(_compute_average_precisions(Tables(spark, data_dir)))
    )


def map_confidence_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each recommender's mean average precision by resampling its users."""
    scores = _compute_average_precisions(Tables(spark, data_dir))
    intervals = bootstrap_means(scores, "recommender", "user_id", "ap", confidence)
    return intervals.toDF("recommender", "n_users", "mean_ap", "ci_low", "ci_high")


def recommender_catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's catalogue coverage and popularity bias."""
    tables = Tables(spark, data_dir)
    return measure_exposure(tables.read("served_lists"), tables.plays("train"))


def served_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each served list for missing, duplicate, unknown and already played tracks, and for ordering."""
    tables = Tables(spark, data_dir)
    return audit_lists(tables.read("served_lists"), tables.plays("train"))


def _find_latest_hits(tables: Tables) -> DataFrame:
    latest_lists = get_latest_lists(with_track_ids(tables.read("served_lists")))
    return find_hits(
        latest_lists.select("user_id", "recommender", "track_ids"),
        tables.plays("validation"),
    )


def _compute_average_precisions(tables: Tables) -> DataFrame:
    return score_hits(_find_latest_hits(tables), LONG_LIST_K).select(
        "recommender", "user_id", "ap"
    )
