"""The stored training table, updated incrementally from the play log in batches of days."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.calendar import utc_date
from tastemill.operators.plays import count_logged_plays
from tastemill.operators.sampling import content_hash
from tastemill.sides import PAIR
from tastemill.sources.versioned import MergeRule, Part, VersionedTable

PLAY_COUNT_MERGE_RULE = MergeRule(
    PAIR,
    {
        "count": "sum(count)",
        "n_new_plays": "sum(n_new_plays)",
        "is_new": "bool_and(is_new)",
    },
)
MERGED_PLAYS_SCHEMA = "play_id bigint, user_id string, track_id string, day date"


class PlayCountTable:
    """One row per user-track pair, with its total ``count``, the ``n_new_plays`` included and an ``is_new`` flag.

    For each UTC day of ``received_at``, the version metadata stores a hash of that day's log and the parts
    holding its merged plays. If the hash changes, the day is merged again, excluding those plays.
    A redelivered play keeps its original ``received_at``, so deduplicating within each day is sufficient.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, merge=PLAY_COUNT_MERGE_RULE)

    def start(self, plays: DataFrame) -> None:
        """Write the initial counts if the table does not exist yet."""
        if self._table.version().number == 0:
            self._table.upsert(
                plays.withColumns({"n_new_plays": F.lit(0), "is_new": F.lit(False)}),
                {"days": {}},
            )

    def merged_days(self) -> set[date]:
        """Return the days that have been merged into the table."""
        return set(map(date.fromisoformat, self._days()))

    def pending_days(self, play_log: DataFrame) -> list[date]:
        """Return the days of the log that are new, or have changed since they were merged."""
        return sorted(map(date.fromisoformat, self._changed(play_log)))

    def merge_days(self, play_log: DataFrame, days: Collection[date]) -> None:
        """Merge the plays received on the given days, skipping those already merged."""
        # The plain range predicate can be pushed down to Parquet to skip the rest of the log.
        in_range = F.col("received_at").between(
            datetime.combine(min(days), time.min, UTC),
            datetime.combine(max(days), time.max, UTC),
        )
        filtered_log = play_log.filter(
            in_range & utc_date("received_at").isin(list(days))
        )
        day_metadata, changed_days = self._days(), self._changed(filtered_log)
        if not changed_days:
            return
        schema = StructType.fromDDL(MERGED_PLAYS_SCHEMA)
        is_changed = F.col("day").isin(*map(date.fromisoformat, changed_days))
        parts_by_day = {
            day: day_metadata[day]["plays"] if day in day_metadata else []
            for day in changed_days
        }
        merged_plays = self._table.scan(
            [Part(name) for name in set().union(*parts_by_day.values())], schema
        ).filter(is_changed)
        plays = (
            filtered_log.withColumn("day", utc_date("received_at"))
            .filter(is_changed)
            .select(schema.names)
            .distinct()
        )
        # The new plays count as merged only once the version that adds their counts references this part.
        part = self._table.write_part(
            plays.join(merged_plays, "play_id", "left_anti").sortWithinPartitions("day")
        )
        day_metadata |= {
            day: {"log": log_hash, "plays": [*parts_by_day[day], part.name]}
            for day, log_hash in changed_days.items()
        }
        counts = count_logged_plays(self._table.scan([part], schema))
        self._table.upsert(
            counts.withColumns({"n_new_plays": F.col("count"), "is_new": F.lit(True)}),
            {"days": day_metadata},
        )

    def read(self) -> DataFrame:
        """Return the latest committed version."""
        return self._table.read()

    def _days(self) -> dict[str, dict]:
        return self._table.version().notes.get("days", {})

    def _changed(self, play_log: DataFrame) -> dict[str, str]:
        """Return the hash of each day's play ids, for the days where it differs from the stored hash."""
        stored_hashes = {day: entry["log"] for day, entry in self._days().items()}
        current_hashes = (
            play_log.groupBy(utc_date("received_at").cast("string"))
            .agg(content_hash("play_id"))
            .collect()
        )
        return {
            day: log_hash
            for day, log_hash in current_hashes
            if stored_hashes.get(day) != log_hash
        }
