"""Streaming aggregations of plays. Each play is counted exactly once, even if it arrives late or is duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import SHORT_LIST_K
from tastemill.functions.calendar import day_number
from tastemill.operators.joins import (
    semi_join,
    materialize_distinct_keys,
    flag_matching_keys,
)
from tastemill.operators.ordering import top_n_per_group
from tastemill.runtime import resolve_output_folder
from tastemill.sides import PAIR, SIDES
from tastemill.sources.tables import Tables
from tastemill.sources.versioned import MergeRule
from tastemill.streaming.batches import (
    IdempotentBatchTable,
    UpsertTable,
    expand_periods,
    collect_periods,
    process_batches,
)
from tastemill.streaming.feed import read_deduplicated_plays

DAYS_PER_WEEK = 7


def stream_play_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the play feed into the (user, track, count) table used for model training."""
    folder = resolve_output_folder(spark, output, "live-counts")
    counts = IdempotentBatchTable(
        spark,
        f"{folder}/result",
        "user_id string, track_id string, count bigint, last_played_at timestamp",
        MergeRule(
            PAIR, {"count": "sum(count)", "last_played_at": "max(last_played_at)"}
        ),
    )

    def handle_batch(plays: DataFrame, batch_id: int) -> None:
        counts.apply(
            batch_id,
            plays.select(
                *PAIR,
                F.lit(1).alias("count"),
                F.col("played_at").alias("last_played_at"),
            ),
        )

    process_batches(
        read_deduplicated_plays(Tables(spark, data_dir), files_per_batch),
        folder,
        handle_batch,
        every,
    )
    return counts.read()


def stream_cold_start_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of plays whose user or track is missing from the training split."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "cold-start")
    train = tables.plays("train")
    known_ids = {side: materialize_distinct_keys(train, side.id) for side in SIDES}
    # Known ids are set to null, so all of a day's non-cold-start plays aggregate into one row.
    merge_rule = MergeRule.summing(["day", "cold_user", "cold_track"], "n_plays")
    counts = IdempotentBatchTable(
        spark, f"{folder}/tallies", merge=merge_rule, sort_by="day"
    )
    daily_metrics = UpsertTable(
        spark,
        f"{folder}/result",
        key="received_date date",
        values="n_plays bigint, n_cold_plays bigint, cold_share double, n_cold_users bigint, n_cold_tracks bigint",
    )

    def handle_batch(plays: DataFrame, batch_id: int) -> None:
        dated_plays = flagged_plays = plays.withColumn("day", day_number("received_at"))
        for side, ids in known_ids.items():
            flagged_plays = flag_matching_keys(flagged_plays, ids, f"knows_{side.name}")
        cold_ids = [
            F.when(~F.col(f"knows_{side.name}"), F.col(side.id)).alias(
                f"cold_{side.name}"
            )
            for side in SIDES
        ]
        counts.apply(
            batch_id, flagged_plays.select("day", *cold_ids, F.lit(1).alias("n_plays"))
        )
        daily_metrics.apply(
            batch_id,
            _aggregate_daily_metrics(
                counts.read().filter(
                    F.col("day").isin(collect_periods(dated_plays, "day"))
                )
            ),
        )

    process_batches(
        read_deduplicated_plays(tables, files_per_batch), folder, handle_batch, every
    )
    return daily_metrics.read().drop("batch_id")


def stream_weekly_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SHORT_LIST_K,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top tracks by distinct listeners for seven-day ``played_at`` windows starting on each UTC date.

    A batch increments a week's listener counts only for listeners not seen in that week by an earlier
    batch. Only the affected weeks are re-ranked, regardless of how old they are.
    """
    folder = resolve_output_folder(spark, output, "weekly-charts")
    listens = IdempotentBatchTable(
        spark,
        f"{folder}/listens",
        "day int, user_id string, track_id string",
        MergeRule.distinct(["day", *PAIR]),
        sort_by="day",
    )
    merge_rule = MergeRule.summing(["week", "track_id"], "n_listeners", "n_plays")
    totals = IdempotentBatchTable(
        spark, f"{folder}/totals", merge=merge_rule, sort_by="week"
    )
    charts = UpsertTable(
        spark,
        f"{folder}/result",
        key="week_start date, pos int",
        values="track_id string, n_listeners bigint, n_plays bigint",
    )

    def handle_batch(plays: DataFrame, batch_id: int) -> None:
        dated_plays = plays.select(day_number("played_at").alias("day"), *PAIR)
        weeks = expand_periods(
            collect_periods(dated_plays, "day"), before=DAYS_PER_WEEK - 1, after=0
        )
        prior_listens = listens.read(merged=False).filter(
            F.col("day").isin(expand_periods(weeks, before=0, after=DAYS_PER_WEEK - 1))
        )
        # Update the totals first: they must read the listens as of before this batch, even on replay.
        totals.apply(batch_id, _compute_weekly_increments(dated_plays, prior_listens))
        listens.apply(batch_id, dated_plays)
        affected_totals = totals.read().filter(F.col("week").isin(weeks))
        top_tracks = top_n_per_group(
            affected_totals, "week", [F.desc("n_listeners"), "track_id"], k
        ).select(
            F.date_from_unix_date("week").alias("week_start"),
            "pos",
            "track_id",
            "n_listeners",
            "n_plays",
        )
        charts.apply(batch_id, top_tracks)

    feed = read_deduplicated_plays(Tables(spark, data_dir), files_per_batch)
    process_batches(feed.dropna(subset="played_at"), folder, handle_batch, every)
    return charts.read().drop("batch_id")


def _aggregate_daily_metrics(counts: DataFrame) -> DataFrame:
    n_cold_plays = F.sum(
        F.when(
            F.coalesce("cold_user", "cold_track").isNotNull(), F.col("n_plays")
        ).otherwise(0)
    )
    return counts.groupBy(F.date_from_unix_date("day").alias("received_date")).agg(
        F.sum("n_plays").alias("n_plays"),
        n_cold_plays.alias("n_cold_plays"),
        (n_cold_plays / F.sum("n_plays")).alias("cold_share"),
        F.count_distinct("cold_user").alias("n_cold_users"),
        F.count_distinct("cold_track").alias("n_cold_tracks"),
    )


def _compute_weekly_increments(
    new_listens: DataFrame, prior_listens: DataFrame
) -> DataFrame:
    """Return listener and play count increments by week and track, given the ``prior_listens`` of those weeks."""
    already_counted = (
        _explode_to_weeks(semi_join(prior_listens, new_listens, PAIR))
        .select("week", *PAIR)
        .distinct()
    )
    listeners = flag_matching_keys(
        _explode_to_weeks(new_listens).groupBy("week", *PAIR).count(),
        already_counted,
        "is_counted",
    )
    is_new = (~F.col("is_counted")).cast("long")
    return listeners.select(
        "week", "track_id", is_new.alias("n_listeners"), F.col("count").alias("n_plays")
    )


def _explode_to_weeks(listens: DataFrame) -> DataFrame:
    """Explode each row into the seven sliding windows containing its ``day``; ``week`` is the start day number."""
    return listens.withColumn(
        "week", F.explode(F.sequence(F.col("day") - (DAYS_PER_WEEK - 1), "day"))
    )
