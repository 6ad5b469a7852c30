"""Check evaluation metrics against hand-computed values and Spark ML's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tastemill.operators.evaluation import (
    summarise_errors,
    find_hits,
    summarise_ranking,
    score_hits,
)
from tastemill.runtime import create_local_dataframe
from tests.support import create_plays_df, collect_rows

# Recommended tracks, held-out tracks and expected (AP, precision@3, NDCG@3). Each letter is a track ID.
CASES = {
    "some hits": ("abcd", "acz", (0.555556, 0.666667, 0.703918)),
    "list shorter than k": ("ef", "f", (0.5, 0.333333, 0.630930)),
    "no hits": ("abc", "g", (0, 0, 0)),
    "truth longer than k": ("bad", "abcde", (0.6, 1, 1)),
    "hit beyond k": ("abcd", "d", (0.25, 0, 0)),
    "empty list": ("", "a", (0, 0, 0)),
    "repeat in truth": ("ab", "aac", (0.5, 0.333333, 0.613147)),
    "repeat in list": ("aa", "a", (2, 0.666667, 1.630930)),
}


def test_ranking_edge_cases_match_hand_computed_values(spark):
    rows = [
        (name, list(recommended)) for name, (recommended, _, _) in CASES.items()
    ] + [("not held out", ["a"])]
    recs_df = create_local_dataframe(
        spark, rows, "user_id string, track_ids array<string>"
    )
    held_out_df = create_plays_df(
        spark,
        [
            (name, track, 1)
            for name, (_, labels, _) in CASES.items()
            for track in labels
        ],
    )

    scores_df = score_hits(find_hits(recs_df, held_out_df), 3).select(
        "user_id", "ap", "precision_at_k", "ndcg_at_k"
    )

    assert {name: metrics for name, *metrics in collect_rows(scores_df)} == {
        name: pytest.approx(metrics, abs=1e-6)
        for name, (_, _, metrics) in CASES.items()
    }


def test_empty_ground_truth_scores_zero(spark):
    hits_df = create_local_dataframe(
        spark, [([], 0)], "hits array<int>, n_truth bigint"
    )
    assert collect_rows(score_hits(hits_df, 3).drop(*hits_df.columns)) == [(0, 0, 0)]


def test_ranking_metrics_match_spark_ml(spark):
    rng = random.Random(4)
    rows = [
        (
            str(user),
            rng.choices(range(40), k=rng.randrange(30)),
            rng.sample(range(40), rng.randrange(1, 25)),
        )
        for user in range(150)
    ]
    df = create_local_dataframe(
        spark, rows, "user_id string, prediction array<double>, label array<double>"
    )
    recs_df = df.select("user_id", F.col("prediction").alias("track_ids"))

    summary = summarise_ranking(
        find_hits(recs_df, df.withColumn("track_id", F.explode("label"))), 10
    ).first()

    metric_names = ("meanAveragePrecision", "precisionAtK", "ndcgAtK")
    assert summary[1:] == pytest.approx(
        [RankingEvaluator(metricName=name, k=10).evaluate(df) for name in metric_names]
    )


def test_rmse_matches_spark_ml(spark):
    predictions_df = spark.range(500).selectExpr(
        "id % 7 user_id", "id % 11 count", "sin(id) * 9 prediction"
    )

    expected = RegressionEvaluator(labelCol="count").evaluate(predictions_df)

    assert summarise_errors(predictions_df).first().rmse == pytest.approx(expected)


def test_huge_counts_do_not_overflow(spark):
    predictions_df = create_plays_df(spark, [("u", "t", 2**62)] * 3).withColumn(
        "prediction", F.lit(0.0)
    )
    assert summarise_errors(predictions_df).first().zero_rmse == pytest.approx(2**62)
