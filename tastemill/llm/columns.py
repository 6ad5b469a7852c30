"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes so that tasks can skip decoding. Nulls become empty bytes."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array's inclusive prefix scan (e.g. cumulative sum or max) in ``O(n log n)`` by stride doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        return let(
            F.pow(F.lit(2), level).cast("int"),
            lambda stride: F.transform(
                acc,
                lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(
                    x
                ),
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to the Arrow schema used for task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))
