"""Streaming jobs over served recommendation lists, which may arrive out of order and days late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.calendar import period_number
from tastemill.operators.served import with_track_ids
from tastemill.runtime import resolve_output_folder
from tastemill.sides import PAIR
from tastemill.sources.tables import Tables
from tastemill.sources.versioned import MergeRule
from tastemill.streaming.batches import (
    IdempotentBatchTable,
    expand_periods,
    collect_periods,
    process_batches,
)
from tastemill.streaming.feed import read_deduplicated_plays

# Plays are attributed to a list for this long after the list was served.
ATTRIBUTION_WINDOW_SECONDS = 168 * 3600


def stream_latest_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest list per user and recommender, ignoring older lists that arrive late."""
    folder = resolve_output_folder(spark, output, "latest-lists")
    latest_lists_table = IdempotentBatchTable(
        spark,
        f"{folder}/result",
        "user_id string, recommender string, list_id bigint, served_at timestamp, track_ids array<string>",
        MergeRule.newest(
            ["user_id", "recommender"],
            "list_id",
            "served_at",
            "track_ids",
            by=["served_at", "list_id"],
        ),
    )
    served_lists = with_track_ids(
        Tables(spark, data_dir).stream("served_lists", files_per_batch)
    )
    stream = served_lists.dropna(subset="user_id").withColumn(
        "track_ids", F.array_compact("track_ids")
    )
    process_batches(
        stream,
        folder,
        lambda batch_df, batch_id: latest_lists_table.apply(batch_id, batch_df),
        every,
    )
    return latest_lists_table.read()


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Attribute incoming plays to the lists that recommended the track to that user in the preceding week.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state, nor could
    it split a hot key. Both sides are stored as Parquet instead, and each batch is joined with only
    the same and adjacent weeks of the other side.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "live-hits")
    plays = (
        read_deduplicated_plays(tables, files_per_batch)
        .dropna(subset="played_at")
        .select(
            "play_id",
            *PAIR,
            "played_at",
            period_number("played_at", ATTRIBUTION_WINDOW_SECONDS).alias("period"),
        )
    )
    served_lists = (
        with_track_ids(tables.stream("served_lists", files_per_batch))
        .dropna(subset="user_id")
        .withColumn("period", period_number("served_at", ATTRIBUTION_WINDOW_SECONDS))
    )
    plays_table = IdempotentBatchTable(
        spark, f"{folder}/plays", plays.schema, sort_by="period"
    )
    lists_table = IdempotentBatchTable(
        spark, f"{folder}/lists", served_lists.schema, sort_by="period"
    )
    hits_table = IdempotentBatchTable(
        spark,
        f"{folder}/result",
        "list_id bigint, play_id bigint, recommender string, track_id string, pos int",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_plays = batch_df.dropna(subset="play_id").select(plays.columns)
        new_lists = batch_df.dropna(subset="list_id").select(served_lists.columns)
        period_filter = F.col("period").isin(
            expand_periods(collect_periods(batch_df, "period"), before=1, after=1)
        )
        old_plays = plays_table.read().filter(period_filter)
        old_lists = lists_table.read().filter(period_filter)
        # Commit the hits first: they must be computed from both tables as they were before this batch, even on replay.
        hits_table.apply(
            batch_id,
            _join_lists_to_plays(new_lists.unionByName(old_lists), new_plays).union(
                _join_lists_to_plays(new_lists, old_plays)
            ),
        )
        plays_table.apply(batch_id, new_plays)
        lists_table.apply(batch_id, new_lists)

    process_batches(
        plays.unionByName(served_lists, allowMissingColumns=True),
        folder,
        process_batch,
        every,
    )
    return hits_table.read()


def _join_lists_to_plays(served_lists: DataFrame, plays: DataFrame) -> DataFrame:
    """Join each track's first occurrence in a list to the user's plays of it within the attribution window."""
    has_no_duplicates = F.size(F.array_distinct("track_ids")) == F.size("track_ids")
    list_entries = (
        served_lists.withColumn("has_no_repeats", has_no_duplicates)
        .select("*", F.posexplode("track_ids").alias("offset", "track_id"))
        .withColumn("pos", F.col("offset") + 1)
        .filter("has_no_repeats or array_position(track_ids, track_id) = pos")
    )
    exploded_plays = plays.withColumn(
        "period", F.explode(F.array("period", F.col("period") - 1))
    )
    delay_micros = F.unix_micros("played_at") - F.unix_micros("served_at")
    return (
        list_entries.join(exploded_plays, [*PAIR, "period"])
        .filter(
            (delay_micros >= 0)
            & (delay_micros < ATTRIBUTION_WINDOW_SECONDS * 1_000_000)
        )
        .select("list_id", "play_id", "recommender", "track_id", "pos")
    )
