"""Jobs that generate scores and recommendations with the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LONG_LIST_K, REG, SHORT_LIST_K
from tastemill.operators.explanations import recommend_with_explanations
from tastemill.operators.neighbours import nearest_neighbours
from tastemill.operators.popularity import fit_charts
from tastemill.operators.search import one_row_per_match
from tastemill.operators.shortlists import RECALL, approximate_top_k
from tastemill.runtime import materialize, resolve_output_folder
from tastemill.sides import TRACK, USER
from tastemill.sources.models import load_model, load_vectors
from tastemill.sources.serving_table import ServingTable
from tastemill.sources.tables import Tables


def score_pairs(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the validation rows with the stored model, dropping rows whose user or track has no vector."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).predict(tables.plays("validation"))


def recommend_user_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K
) -> DataFrame:
    """Recommend the top-k tracks for each validation user with a vector, including already played tracks."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).recommend(k, users=tables.plays("validation"))


def recommend_unplayed(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K
) -> DataFrame:
    """Recommend the top-k tracks for each test user with a vector, excluding their entire training history."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).recommend(
        k, users=tables.plays("test"), exclude=tables.plays("train")
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K
) -> DataFrame:
    """Recommend unplayed tracks for users in all splits, falling back to popularity for cold-start users."""
    tables = Tables(spark, data_dir)
    model = load_model(tables, model_dir)
    train = tables.plays("train")
    users = materialize(tables.splits().select("user_id").distinct())
    model_recs = model.recommend(k, users, exclude=train)
    fallback = fit_charts(train).recommend(model.unknown(users, USER), k, exclude=train)
    return model_recs.withColumn("source", F.lit("model")).unionByName(
        fallback.withColumnRenamed("baseline", "source")
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K,
    reg: float = REG
) -> DataFrame:
    """Recommend unplayed tracks based on each user's current history, attributing each to a played track."""
    tables = Tables(spark, data_dir)
    return recommend_with_explanations(
        tables.plays("train"), *load_vectors(tables, TRACK, model_dir), k, reg
    )


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K,
    output: str | None = None
) -> DataFrame:
    """Publish each user's top-k tracks to a serving table, resuming any interrupted run."""
    serving_table = ServingTable(spark, resolve_output_folder(spark, output, "serving"))
    serving_table.publish(load_model(Tables(spark, data_dir), model_dir), k)
    return serving_table.read()


def track_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K
) -> DataFrame:
    """Return the top-k users for each track, excluding users who have already played it."""
    tables = Tables(spark, data_dir)
    return load_model(tables, model_dir).audiences(k, exclude=tables.plays("train"))


def similar_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K
) -> DataFrame:
    """Find the k nearest neighbours of each played track by cosine similarity."""
    tables = Tables(spark, data_dir)
    played_ids = tables.plays("train").select(F.col("track_id").alias("id"))
    vectors, rank = load_vectors(tables, TRACK, model_dir)
    neighbours = nearest_neighbours(vectors, rank, k, wanted=played_ids)
    return one_row_per_match(neighbours, "track_id", "similar_track_id", "similarity")


def approx_recommend_all(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = LONG_LIST_K,
    recall: float = RECALL
) -> DataFrame:
    """Approximate each user's top-k tracks by scoring only a candidate set shared by similar users."""
    model = load_model(Tables(spark, data_dir), model_dir)
    top_k = approximate_top_k(model.vectors(USER), model.catalogue, k, recall)
    return one_row_per_match(top_k, "user_id", "track_id")


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K,
    reach: float = 0.4
) -> DataFrame:
    """Find each user's approximate nearest neighbours without an all-pairs comparison.

    The default ``reach`` gives over 90% recall; 1 gives exact results at several times the cost.
    """
    vectors, rank = load_vectors(Tables(spark, data_dir), USER, model_dir)
    neighbours = nearest_neighbours(vectors, rank, k, reach=reach)
    return one_row_per_match(neighbours, "user_id", "similar_user_id", "similarity")
