"""Join helpers that handle skewed keys."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tastemill.runtime import materialize

BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 48

# Size multiplier for broadcasts repeated on every step or fit, since each one passes through the driver.
REPEATED_BROADCAST_FACTOR = 8

# Maximum build-side size per task in a shuffle hash join, whose hash table cannot spill.
MAX_HASH_JOIN_BYTES = 48 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with one or a few rows per key.

    Spark broadcasts a small lookup table. Otherwise, adaptive query execution splits a skewed
    partition across tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A groupBy on the same key just before or after
    the join would silently disable that. Adding the key's hash to the join keys gives the join its
    own partitioning, so it stays eligible for skew join optimisation.
    """
    keys = [on] if isinstance(on, str) else on
    if all(df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys):
        key_hash = F.hash(*keys)
    else:
        # Equal keys of different types hash differently, so cast both sides to their common type first.
        common_schema = df.select(keys).union(lookup_df.select(keys)).schema
        key_hash = F.hash(
            *(F.col(field.name).cast(field.dataType) for field in common_schema)
        )
    hash_col = unique_column_name("_key_hash", df, lookup_df)
    return (
        df.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def unique_column_name(wanted: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while wanted.lower() in existing_names:
        wanted += "_"
    return wanted


def semi_join(df: DataFrame, source: DataFrame, on: str | list[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``source``, which may contain duplicate keys."""
    return lookup_join(df, source.select(on).distinct(), on, "left_semi").select(
        df.columns
    )


def flag_matching_keys(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key is in ``keys``, which must be distinct."""
    flagged = lookup_join(
        df, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a join table with numeric, string and vector columns, in one scan."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(n_bytes: int, is_repeated: bool = False) -> bool:
    """Return whether a table of this size is within the threshold for a one-off or repeated broadcast."""
    return (
        n_bytes * (REPEATED_BROADCAST_FACTOR if is_repeated else 1) <= BROADCAST_BYTES
    )


def broadcast_if_small(
    df: DataFrame, n_bytes: int | None = None, is_repeated: bool = False
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, estimating its size unless ``n_bytes`` is given.

    Spark estimates an aggregate to be about as large as its input. Runtime statistics would correct that
    only after the other side of the join had started shuffling, which is the cost a broadcast should avoid.
    """
    n_bytes = estimate_table_bytes(df) if n_bytes is None else n_bytes
    return F.broadcast(df) if fits_broadcast(n_bytes, is_repeated) else df


def force_shuffle_join(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Hint a shuffle join, even where Spark would otherwise broadcast one side.

    Pass ``n_bytes`` only if the keys are distinct. Small partitions then use a hash join to avoid sorting the other side.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if n_bytes is not None and n_bytes <= n_partitions * MAX_HASH_JOIN_BYTES
        else "merge"
    )


def materialize_distinct_keys(source: DataFrame, on: str | list[str]) -> DataFrame:
    """Materialize the distinct keys of ``source`` for joining to a much larger table."""
    return broadcast_if_small(materialize(source.select(on).distinct()))


def fill_missing_groups(
    report: DataFrame, groups: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Return one report row per row of ``groups``; missing groups get 0 in ``count_cols`` and null elsewhere."""
    return groups.join(report, groups.columns, "left").fillna(0, count_cols)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup both sides by ``key`` and apply ``func`` to each group. The caller must bound the group sizes."""
    # Columns are ambiguous if one side derives from the other; re-aliasing gives them new expression ids.
    aliased_right = right.toDF(*right.columns)
    return (
        left.groupBy(key).cogroup(aliased_right.groupBy(key)).applyInArrow(func, schema)
    )
