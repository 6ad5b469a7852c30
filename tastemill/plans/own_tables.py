"""Jobs for interaction tables with custom paths, column names and types.

Ids may be strings or integers, and ratings any numeric type. Relative paths resolve against the data
directory. Rows with a null or a non-finite rating are dropped; rows are not deduplicated.
"""

import logging
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LONG_LIST_K, RANK, REG
from tastemill.operators.als import AlsSettings, fit_als
from tastemill.operators.bias import fit_bias
from tastemill.operators.evaluation import Truth, summarise_errors, summarise_ranking
from tastemill.operators.joins import semi_join
from tastemill.operators.popularity import fit_charts
from tastemill.operators.trials import RankingMetrics
from tastemill.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_local_dataframe,
)
from tastemill.sides import PAIR, TRACK, USER
from tastemill.sources.outputs import replace_table
from tastemill.sources.tables import read_plays

logger = logging.getLogger(__name__)


def recommend_from_own_table(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = "lineitem.parquet",
    user: str = "l_suppkey",
    item: str = "l_partkey",
    rating: str = "l_discount",
    rank: int = RANK,
    reg: float = REG,
    k: int = LONG_LIST_K,
    output: str | None = None,
) -> DataFrame:
    """Fit a factor model on any interaction table, and write its factors and each user's top-k items.

    The Parquet tables ``user_factors``, ``item_factors`` and ``lists`` preserve the original id types.
    The result has one row per ``side`` and ``id``, with ids cast to string if only one side uses integers.
    The defaults are an example: TPC-H line items, with suppliers as users, parts as items and discounts as ratings.
    """
    plays = read_plays(spark, _resolve_path(data_dir, path), user, item, rating)
    user_type, item_type = (dict(plays.dtypes)[name] for name in PAIR)
    model = fit_als(_cast_ids_to_string(plays), AlsSettings(rank, reg))
    folder = resolve_output_folder(spark, output, "own-recommendations")

    def write_table(df: DataFrame, id_type: str, name: str) -> DataFrame:
        stored = replace_table(
            df.withColumn("id", F.col("id").cast(id_type)), folder, name
        )
        return (
            stored
            if user_type == item_type
            else stored.withColumn("id", F.col("id").cast("string"))
        )

    top_k = model.recommend_lists(k).selectExpr(
        "user_id as id", f"cast(track_ids as array<{item_type}>) as item_ids"
    )
    users = write_table(model.vectors(USER), user_type, "user_factors").join(
        write_table(top_k, user_type, "lists"), "id"
    )
    items = write_table(model.vectors(TRACK), item_type, "item_factors")
    return users.select(F.lit("user").alias("side"), "*").unionByName(
        items.withColumn("side", F.lit("item")), allowMissingColumns=True
    )


def evaluate_own_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    train: str,
    validation: str,
    test: str,
    user: str,
    item: str,
    rating: str,
    rank: int = RANK,
    reg: float = REG,
    k: int = LONG_LIST_K,
) -> DataFrame:
    """Fit the bias, popularity and ALS models on ``train``, and evaluate them on ``validation`` and ``test``.

    ``bias_rmse`` covers all held-out rows. Mean average precision covers the ``n_users`` users also present
    in the training table; items they rated in training are not excluded from their recommendations.
    """
    paths = {"train": train, "validation": validation, "test": test}
    settings = AlsSettings(rank, reg)
    held_out = {
        split: read_plays(spark, _resolve_path(data_dir, path), user, item, rating)
        for split, path in paths.items()
    }
    plays = held_out.pop("train")
    fit_funcs = (
        fit_bias,
        fit_charts,
        lambda df: fit_als(_cast_ids_to_string(df), settings),
    )
    bias_model, popularity_model, als_model = run_concurrently(
        spark, lambda fit: fit(plays), fit_funcs
    )

    def evaluate_split(split: str) -> tuple:
        known_user_pairs = materialize(
            semi_join(held_out[split].select(PAIR).distinct(), plays, "user_id")
        )
        bias_metrics = summarise_errors(bias_model.predict(held_out[split])).first()
        popularity_metrics = summarise_ranking(
            popularity_model.find_hits(known_user_pairs, k), k
        ).first()
        als_metrics = RankingMetrics.of(
            als_model, Truth.of(_cast_ids_to_string(known_user_pairs)), k
        )
        row = (
            split,
            als_metrics.n_users,
            bias_metrics.rmse,
            popularity_metrics.mean_ap,
            als_metrics.mean_ap,
        )
        logger.info(
            "%s, top %d: %s has %d users, bias RMSE %s, MAP %s by popularity, %s by ALS",
            settings,
            k,
            *row,
        )
        return row

    return create_local_dataframe(
        spark,
        run_concurrently(spark, evaluate_split, held_out),
        "split string, n_users bigint, bias_rmse double, popularity_ap double, als_ap double",
    )


def _resolve_path(data_dir: str, path: str) -> str:
    return (
        path
        if path.startswith("/") or urlsplit(path).scheme
        else f"{str(data_dir).rstrip('/')}/{path}"
    )


def _cast_ids_to_string(plays: DataFrame) -> DataFrame:
    """Cast user and track ids to string, since a factor model stores both in a single string column."""
    return plays.withColumns({name: F.col(name).cast("string") for name in PAIR})
