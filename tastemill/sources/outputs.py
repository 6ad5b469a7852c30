"""Plain Parquet output tables, compatible with any Parquet reader and overwritten on rerun."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tastemill.runtime import resolve_hadoop_path
from tastemill.sources.schemas import column


def replace_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``folder/name`` with ``df`` and return the data read back from it.

    The previous table stays in place until the new one is fully staged, and is then archived under ``_replaced``.
    """
    spark = df.sparkSession
    run_id = f"{name}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    fs, table = resolve_hadoop_path(spark, f"{folder}/{name}")
    staging, backup = (
        resolve_hadoop_path(spark, f"{folder}/{subdir}/{run_id}")[1]
        for subdir in ("_staged", "_replaced")
    )
    df.write.partitionBy(*partition_by).parquet(staging.toString())
    moves = (
        [(table, backup), (staging, table)] if fs.exists(table) else [(staging, table)]
    )
    for source, target in moves:
        if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"Could not move {source} to {target}")
    return (
        spark.read.schema(df.schema)
        .parquet(table.toString())
        .select(*map(column, df.columns))
    )
