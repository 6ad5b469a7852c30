"""Test physical plan properties that result checks on small datasets cannot catch."""

import re

import pytest
from pyspark.sql import functions as F

from tastemill.catalog import all_jobs
from tastemill.operators import joins, least_squares
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.operators.least_squares import Histories, aggregate_evidence
from tastemill.sources.tables import Tables
from tests.support import configured, record_calls

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_join_enables_skew_optimization_unlike_plain_join(spark, plan_of):
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 999) key", "hash(id) value"
    )
    means_df = skewed_df.groupBy("key").agg(F.avg("value").alias("mean"))

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max(F.col("value") - F.col("mean")))
        result_df.collect()
        return "skew=true" in plan_of(result_df)

    with configured(spark, LARGE_DATA_CONF):
        assert uses_skew_join(lookup_join(skewed_df, means_df, "key"))
        assert not uses_skew_join(skewed_df.join(means_df, "key"))


def test_lookup_join_matches_mixed_key_types_and_preserves_columns(spark):
    df = spark.range(5).selectExpr("int(id) key", "'mine' _key_hash")
    lookup_df = spark.range(-2, 9).selectExpr("id key", "id * id square")

    assert sorted(lookup_join(df, lookup_df, "key").collect()) == [
        (key, "mine", key * key) for key in range(5)
    ]


def test_broadcast_threshold_uses_byte_size_not_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)

    def is_broadcast(column_expr):
        lookup_df = broadcast_if_small(spark.range(100).selectExpr("id", column_expr))
        return "Broadcast" in plan_of(spark.range(10).join(lookup_df, "id"))

    with configured(spark, LARGE_DATA_CONF):
        assert is_broadcast("'short' name")
        assert not is_broadcast("repeat('long', 500) name")
        assert not is_broadcast("array_repeat(0D, 150) features")


@pytest.mark.parametrize(
    "n_bytes", [0, 1 << 40], ids=["broadcast vectors", "shuffled vectors"]
)
def test_skewed_histories_are_balanced_and_not_reshuffled(
    spark, plan_of, monkeypatch, n_bytes
):
    monkeypatch.setattr(least_squares, "SLICE_PAIRS", 500)
    monkeypatch.setattr(least_squares, "BLOCK_BYTES", 2 << 20)
    plays_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 9000) as id", "id as other"
    )
    histories = Histories(
        aggregate_evidence(plays_df, ["id", "other"], F.lit(1)), rank=2
    )
    materialize_calls = record_calls(monkeypatch, least_squares, "materialize")

    with configured(spark, LARGE_DATA_CONF):
        histories.solve(
            spark.range(90_000).selectExpr("id", "array(sin(id), 1D) features"),
            2,
            0.1,
            n_bytes,
        )

    block_sizes = [
        row[1]
        for row in histories._histories.groupBy("block")
        .agg(F.sum(F.size("other")))
        .collect()
    ]
    histories.close()
    assert len(block_sizes) >= 7 and max(block_sizes) < 1.3 * sum(block_sizes) / len(
        block_sizes
    )
    downstream_plan = plan_of(*materialize_calls[0]).split("InMemoryTableScan")[0]
    assert (
        "FlatMapCoGroups" if n_bytes else "MapInArrow"
    ) in downstream_plan and "Exchange" not in downstream_plan


def test_scoring_uses_all_cores_after_join_on_user(spark, odd_dir):
    n_cores = spark.sparkContext.defaultParallelism
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(n_cores),
        },
    ):
        assert (
            all_jobs()["recommend_unplayed"](spark, odd_dir).rdd.getNumPartitions()
            == n_cores
        )


def test_users_from_both_splits_are_scored_in_one_pass(spark, odd_dir, plan_of):
    assert (
        plan_of(all_jobs()["stored_model_ranking_metrics"](spark, odd_dir)).count(
            "MapInArrow"
        )
        == 1
    )


def test_null_filters_are_pushed_down_to_parquet(spark, odd_dir, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of(Tables(spark, odd_dir).plays("train"))
    )
    assert (
        pushed_filters[1] == "IsNotNull(user_id), IsNotNull(track_id), IsNotNull(count)"
    )


def test_list_ranking_metrics_prunes_rating_column(spark, odd_dir, plan_of):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(
            r"ReadSchema: (.*)",
            plan_of(all_jobs()["list_ranking_metrics"](spark, odd_dir)),
        )
    assert any("recommendations" in schema for schema in schemas)
    assert not any("rating" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "cold_start_filter",
        "recommender_ranking_metrics",
        "score_pairs",
        "served_list_audit",
        "split_code_mismatch",
        "split_overlap_report",
        "stored_model_rmse",
    ],
)
def test_relational_jobs_avoid_python_udfs_and_cartesian_products(
    spark, odd_dir, plan_of, name
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        plan_of(all_jobs()[name](spark, odd_dir)),
    )
