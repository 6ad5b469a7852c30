"""Dictionary-encodes user and track ids as dense integers, using DataFrames to scale to any cardinality.

Codes are assigned from 0 by descending row count, with ties broken by ascending id. They are fitted
on the training plays only and then applied to all splits, so the mapping is consistent across splits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    lookup_join,
    force_shuffle_join,
)
from tastemill.operators.ordering import add_row_number
from tastemill.sides import SIDES, Side

MAX_INT_CODE = 2**31 - 1


class SideSize(NamedTuple):
    """A side's distinct id count, row count, and estimated lookup table size in bytes."""

    n_ids: int = 0
    n_rows: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class Dictionaries:
    """Id-to-code mappings, stored as rows of ``side``, ``id``, ``n_rows``, ``n_positive`` and ``code``."""

    entries: DataFrame

    def of(self, side: Side, *extra_cols: str) -> DataFrame:
        """Return one side's code-to-id lookup table, using that side's column names."""
        side_entries = self.entries.filter(F.col("side") == side.name)
        return side_entries.select(
            F.col("id").alias(side.id), F.col("code").alias(side.code), *extra_cols
        )

    def size(self, side: Side) -> SideSize:
        """Return size statistics for one side."""
        return self._sizes.get(side.name, SideSize())

    def encode(
        self,
        plays: DataFrame,
        unknown: Literal["null", "drop", "error"] = "null",
        sides: Sequence[Side] = SIDES,
        is_repeated: bool = False,
    ) -> DataFrame:
        """Replace the ids of ``sides`` with their codes; ``unknown`` controls how unseen ids are handled.

        Set ``is_repeated`` if the job encodes more than once, which lowers the broadcast threshold.
        """
        if unknown not in ("null", "drop", "error"):
            raise ValueError(
                f"unknown must be 'null', 'drop' or 'error', not {unknown!r}"
            )
        encoded = plays
        for side in sides:
            codes = self.of(side)
            n_bytes = self.size(side).n_bytes
            codes = (
                F.broadcast(codes)
                if fits_broadcast(n_bytes, is_repeated)
                else force_shuffle_join(codes, n_bytes)
            )
            encoded = lookup_join(
                encoded, codes, side.id, "inner" if unknown == "drop" else "left"
            )
            if unknown == "error":
                unknown_id_error = F.raise_error(
                    F.concat_ws(" ", F.lit(f"Unknown {side.id}"), side.id)
                )
                encoded = encoded.withColumn(
                    side.code, F.coalesce(side.code, unknown_id_error)
                )
        column_mapping = {side.id: side.code for side in sides}
        return encoded.select(
            [column_mapping.get(col_name, col_name) for col_name in plays.columns]
        )

    def decode(self, df: DataFrame, side: Side) -> DataFrame:
        """Add the original id for a side's code column, dropping rows with unknown codes."""
        return lookup_join(
            df.withColumn(side.code, F.col(side.code).cast("long")),
            self.of(side),
            side.code,
        )

    @cached_property
    def _sizes(self) -> dict[str, SideSize]:
        sizes = self.entries.groupBy("side").agg(
            F.count("*"),
            F.sum("n_rows"),
            F.sum(F.octet_length("id") + ROW_OVERHEAD_BYTES),
        )
        return {side: SideSize(*size) for side, *size in sizes.collect()}


def count_ids(
    plays: DataFrame, *group_cols: str, sides: tuple[Side, ...] = SIDES
) -> DataFrame:
    """Count total rows and rows with a positive count per id, with all sides in one DataFrame."""
    counts = (
        plays.groupBy(
            *group_cols, F.lit(side.name).alias("side"), F.col(side.id).alias("id")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("count") > 0).alias("n_positive"),
        )
        for side in sides
    )
    return reduce(DataFrame.unionByName, counts)


def fit_dictionaries(plays: DataFrame, sides: tuple[Side, ...] = SIDES) -> Dictionaries:
    """Assign a code to each distinct id in ``plays``."""
    return Dictionaries(_assign_codes(count_ids(plays, sides=sides)))


def encode_new_ids(existing_codes: DataFrame, plays: DataFrame) -> DataFrame:
    """Assign codes to ids in ``plays`` that have none yet, starting after each side's largest code.

    Both ``existing_codes`` and the result have the columns ``side``, ``id`` and ``code``.
    """
    new_ids = _assign_codes(
        count_ids(plays).join(existing_codes, ["side", "id"], "left_anti")
    )
    next_codes = existing_codes.groupBy("side").agg(
        (F.max("code") + 1).alias("next_code")
    )
    code = F.col("code") + F.coalesce("next_code", F.lit(0))
    return new_ids.join(F.broadcast(next_codes), "side", "left").select(
        "side", "id", code.alias("code")
    )


def compare_codings(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Encode the two splits independently and report which training id each validation code decodes to."""
    combined = train.withColumn("is_train", F.lit(True)).unionByName(
        validation.withColumn("is_train", F.lit(False))
    )
    codes = _assign_codes(count_ids(combined, "is_train"), "is_train")
    train_codes = codes.filter("is_train").select("side", "id", "code")
    return (
        codes.filter(~F.col("is_train"))
        .select("side", "id", F.col("code").alias("validation_code"))
        .join(train_codes.toDF("side", "id", "train_code"), ["side", "id"], "left")
        .join(
            train_codes.toDF("side", "read_as", "validation_code"),
            ["side", "validation_code"],
            "left",
        )
        .select(
            "side",
            "id",
            cast_code_to_int("validation_code"),
            cast_code_to_int("train_code"),
            "read_as",
            F.col("read_as").eqNullSafe(F.col("id")).alias("agrees"),
        )
    )


def cast_code_to_int(col_name: str) -> Column:
    """Cast a code column to a 32-bit integer, raising an error on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(F.lit(f"{col_name} does not fit in 32 bits"))
    return (
        F.when(F.col(col_name) > MAX_INT_CODE, overflow_error)
        .otherwise(F.col(col_name).cast("int"))
        .alias(col_name)
    )


def _assign_codes(counts: DataFrame, *group_cols: str) -> DataFrame:
    return add_row_number(
        counts, [F.desc("n_rows"), "id"], "code", within=[*group_cols, "side"]
    )
