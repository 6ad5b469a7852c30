"""Micro-batch stream processing with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.runtime import materialize, create_local_dataframe
from tastemill.sources.schemas import naming_bad_file
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.versioned import MergeRule, VersionedTable

# Duplicates may arrive at any time, so play ids stay in state indefinitely. RocksDB keeps the state on disk,
# and changelog checkpointing uploads only each batch's changes. Existing session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


class IdempotentBatchTable(VersionedTable):
    """A table that records the last committed batch id and ignores replayed batches."""

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        return self.version().notes.get("batch_id", -1) >= batch_id

    def apply(self, batch_id: int, df: DataFrame, **notes) -> None:
        """Upsert a batch's rows unless the batch is already committed."""
        if not self.has(batch_id):
            self.upsert(df, {"batch_id": batch_id, **notes})

    def before(self, batch_id: int) -> DataFrame:
        """Return the unmerged snapshot preceding the current batch, even if that batch is already committed."""
        return self.read(self.version().number - self.has(batch_id), merged=False)


class UpsertTable(IdempotentBatchTable):
    """A table that tags rows with their ``batch_id`` and keeps the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        values: str,
        sort_by: str | None = None,
    ):
        values = f"{values}, batch_id bigint"
        merge_rule = MergeRule.newest(
            StructType.fromDDL(key).names,
            *StructType.fromDDL(values).names,
            by=["batch_id"],
        )
        super().__init__(spark, folder, f"{key}, {values}", merge_rule, sort_by)

    def apply(self, batch_id: int, df: DataFrame, **notes) -> None:
        super().apply(
            batch_id, df.withColumn("batch_id", F.lit(batch_id).cast("long")), **notes
        )


def process_batches(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its id. An interrupted batch is replayed on restart."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. The union moves the materialized
        # batch into the caller's session, so that the handler's joins can split skewed partitions.
        materialized_df = materialize(batch_df)
        batch_handler(
            create_local_dataframe(spark, [], materialized_df.schema).union(
                materialized_df
            ),
            batch_id,
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _temporary_conf_defaults(spark, STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    try:
        with naming_bad_file(
            spark, {f"/{name}.parquet": schema for name, schema in SCHEMAS.items()}
        ):
            query.awaitTermination()
    finally:
        query.stop()


def collect_periods(batch_df: DataFrame, period_col: str) -> list[int]:
    """Collect the distinct day or week numbers in a batch; the result size is bounded by its date range."""
    return [period for (period,) in batch_df.select(period_col).distinct().collect()]


def expand_periods(periods: list[int], before: int, after: int) -> list[int]:
    """Extend ``periods`` with adjacent ones, for use as a literal filter that can be pushed down to Parquet."""
    return sorted(
        {period + offset for period in periods for offset in range(-before, after + 1)}
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session, so a starting query can copy them."""
    with _settings_lock:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_names:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_names:
                spark.conf.unset(name)
