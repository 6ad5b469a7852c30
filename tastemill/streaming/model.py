"""Streaming jobs that apply the stored model to incoming plays."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import REG, SHORT_LIST_K
from tastemill.operators.factor_model import explode_recommendations
from tastemill.operators.sampling import fingerprint
from tastemill.runtime import resolve_output_folder
from tastemill.sides import PAIR
from tastemill.sources.models import load_model
from tastemill.sources.tables import Tables
from tastemill.sources.versioned import MergeRule
from tastemill.streaming.batches import (
    IdempotentBatchTable,
    UpsertTable,
    process_batches,
)
from tastemill.streaming.feed import read_deduplicated_plays
from tastemill.streaming.keyed import BucketedTable
from tastemill.streaming.online_model import OnlineModel


def stream_score_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming play with the stored model, flagging those that cannot be scored."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live-scores")
    model = load_model(tables, model_dir)
    scores_table = IdempotentBatchTable(
        spark,
        f"{folder}/result",
        "play_id bigint, user_id string, track_id string, status string, score double",
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        scored_plays = model.predict_or_mark(plays.select("play_id", *PAIR))
        scores_table.apply(
            batch_id, scored_plays.withColumnRenamed("prediction", "score")
        )

    process_batches(
        read_deduplicated_plays(tables, files_per_batch), folder, process_batch, every
    )
    return scores_table.read()


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = SHORT_LIST_K,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh each active user's recommendations, excluding tracks they played in the training data or since.

    Only the set of played user-track pairs matters, which duplicates cannot change, so the stream is stateless.
    The first run buckets the play histories and user factors by user, and each batch reads only the buckets it needs.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live-recommendations")
    model = load_model(tables, model_dir)
    train_pairs = tables.plays("train").select(PAIR)
    played_pairs_table = IdempotentBatchTable(
        spark,
        f"{folder}/played",
        "bucket int, user_id string, track_id string",
        MergeRule.distinct(["bucket", *PAIR]),
        sort_by="bucket",
    )
    history_table = BucketedTable(
        spark,
        f"{folder}/start/played",
        "user_id",
        lambda: train_pairs,
        played_pairs_table,
    )
    user_factors_table = BucketedTable(
        spark,
        f"{folder}/start/users-{fingerprint(model.users)}",
        "user_id",
        lambda: model.users,
    )
    recommendations_table = UpsertTable(
        spark,
        f"{folder}/result",
        key="user_id string",
        values="track_ids array<string>, scores array<double>",
    )

    def process_batch(pairs: DataFrame, batch_id: int) -> None:
        active_users = pairs.select("user_id").distinct()
        # The top-k search deduplicates the pairs itself.
        history = history_table.before(
            batch_id, active_users, merged=False
        ).unionByName(pairs)
        history_table.apply(batch_id, pairs)
        recommendations_table.apply(
            batch_id,
            model.lists_for(
                user_factors_table.before(batch_id, active_users), k, exclude=history
            ),
        )

    process_batches(
        tables.stream("play_log", files_per_batch).select(PAIR).dropna(),
        folder,
        process_batch,
        every,
    )
    return explode_recommendations(recommendations_table.read())


def stream_online_factor_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    reg: float = REG,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the stored model incrementally from the play stream between full retrainings.

    After each batch, the factors of its users are recomputed from their full history (training and
    logged plays), followed by the factors of its tracks. A new id gets a vector as soon as it has an
    interaction with an id that has one. Returns the full model as ``side``, ``id`` and ``features``, with
    the ``batch_id`` of each vector's last update, or null if it has never been updated.
    An output folder is tied to the model and training plays that it was initialized with.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live-factors")
    stream = read_deduplicated_plays(tables, files_per_batch)
    model = OnlineModel(
        load_model(tables, model_dir), tables.plays("train"), folder, reg
    )
    process_batches(stream, folder, model.learn, every)
    return model.to_table()
