"""Distributed row numbering and per-group top-N without a single-partition sort."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.runtime import materialize


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number as ``output_col``, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. ``within`` restarts the numbering per group and is meant for a few large groups.
    """
    sort_keys = [*within, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # A run is one group's contiguous rows in one partition, so at most partitions + groups rows are collected.
    runs = (
        partitioned.groupBy("_range", *within)
        .agg(F.min("_serial").alias("first"), F.count("*"))
        .collect()
    )
    partition_offsets = np.zeros(
        1 + max((run["_range"] for run in runs), default=0), dtype=np.int64
    )
    group_starts, n_preceding = {}, 0
    for partition_id, *group_key, first_row_id, n_rows in sorted(
        runs, key=lambda run: run.first
    ):
        partition_offsets[partition_id] = n_preceding - first_row_id
        group_starts.setdefault(tuple(group_key), n_preceding)
        n_preceding += n_rows
    row_num = F.col("_serial") + F.lit(partition_offsets)[F.col("_range")]
    group_start = F.coalesce(
        *(F.when(row_num >= start, start) for start in reversed(group_starts.values())),
        F.lit(0)
    )
    return partitioned.select(*df.columns, (row_num - group_start).alias(output_col))


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``pos``.

    For ``n`` up to 1000, Spark applies the window group limit before the shuffle, so each task
    shuffles at most ``n`` rows of a skewed group.
    """
    pos = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("pos", pos).filter(F.col("pos") <= n)
