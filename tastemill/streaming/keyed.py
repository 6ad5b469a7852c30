"""Hash-bucketed tables that let a batch read only the rows for its keys."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    lookup_join,
)
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.batches import IdempotentBatchTable

# A key lookup reads one bucket. Buckets exceed the target size only when there would be too many folders to list.
BUCKET_ROWS = 200_000
MAX_BUCKETS = 1 << 18


class BucketedTable:
    """An initial snapshot, partitioned once by hash bucket of ``key``, plus optional incremental changes.

    ``changes`` must have a merge rule and be sorted by ``bucket``, so that Parquet skips the other buckets.
    ``start`` is called only if ``folder`` is still empty, so a restart resumes from the same snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        start: Callable[[], DataFrame],
        changes: IdempotentBatchTable | None = None,
    ):
        self.key, self.changes = key, changes
        table = VersionedTable(spark, folder)
        if table.version().number == 0:
            initial_df = start()
            self._n_buckets = min(
                max(1, ceil(initial_df.count() / BUCKET_ROWS)), MAX_BUCKETS
            )
            # Rebalancing, unlike repartitioning, splits the bucket of a hot key over many tasks.
            table.replace(
                self._bucketed(initial_df).hint("rebalance", "bucket"),
                {"n_buckets": self._n_buckets},
                ["bucket"],
            )
        self._n_buckets = table.version().notes["n_buckets"]
        self.start = table.read()

    def before(self, batch_id: int, keys: DataFrame, merged: bool = True) -> DataFrame:
        """Return the rows for the distinct ``keys`` as they were before a batch, even when it is replayed.

        Pass ``merged=False`` to avoid a shuffle if the caller aggregates the rows anyway.
        """
        key_bytes = F.sum(F.octet_length(self.key) + ROW_OVERHEAD_BYTES)
        bytes_by_bucket = dict(
            self._bucketed(keys.toDF(self.key))
            .groupBy("bucket")
            .agg(key_bytes)
            .collect()
        )
        lookup_keys = broadcast_if_small(
            keys.toDF(self.key), sum(bytes_by_bucket.values())
        )
        bucket_filter = f"bucket in ({', '.join(map(str, bytes_by_bucket)) or 'null'})"

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.filter(bucket_filter), lookup_keys, self.key, "left_semi"
            )

        if self.changes is None:
            return filter_by_keys(self.start).drop("bucket")
        combined_df = self.changes.before(batch_id).unionByName(
            self.start, allowMissingColumns=True
        )
        return (
            self.changes.merge.apply(filter_by_keys(combined_df))
            if merged
            else filter_by_keys(combined_df)
        ).drop("bucket")

    def apply(self, batch_id: int, df: DataFrame, **notes) -> None:
        """Upsert a batch's changes unless the batch is already committed."""
        self.changes.apply(batch_id, self._bucketed(df), **notes)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(self.key), self._n_buckets).cast("int")
        )
