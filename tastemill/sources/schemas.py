"""Schema validation that rejects Parquet input if any file has a missing or mistyped column.

Spark infers a folder's schema from one file, and reads columns missing from other files as null. It can
fill in a default value instead, so a sentinel default that never occurs in real data identifies those files.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Defaults for missing columns. They lie outside the range of real values, so min/max statistics can rule them out.
MISSING_COLUMN_SENTINELS = {
    StringType: "'\U0010ffff\U0010ffff missing column'",
    LongType: "-9223372036854775801L",
    FloatType: "CAST('-3.4028e38' AS FLOAT)",
    DoubleType: "-1.7976e308D",
    TimestampType: "TIMESTAMP '9999-01-02 03:04:05.678901Z'",
}

# Extracts the file path from read errors raised by Spark or :func:`fail_on_missing_columns`.
UNREADABLE_FILE_PATTERN = re.compile(r"while reading file (\S+)\. ")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: str | StructType, source: str) -> DataFrame:
    """Select the declared columns by name, or raise a :class:`SchemaError` listing every mismatch.

    Integers and floating-point numbers may have any width; nothing else is converted.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    integer_cols = [
        field.name
        for field in expected_schema
        if isinstance(field.dataType, IntegralType)
    ]
    return df.select(
        [
            column(name).cast("long") if name in integer_cols else column(name)
            for name in expected_schema.names
        ]
    )


def read_validated(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the declared columns of a Parquet file or folder, validating every file on the executors.

    For columns with statistics, validation reads only footers. Arrays have none and are scanned once.
    """
    df = spark.read.parquet(path)
    projected_df = enforce_schema(df, schema, path)
    if len(df._jdf.inputFiles()) == 1:
        return projected_df
    read_schema = with_sentinel_defaults(projected_df.schema)
    df = spark.read.schema(read_schema).parquet(path)
    flagged_file_dfs = [
        df.filter(is_missing).select("_metadata.file_path")
        for is_missing in _missing_column_conditions(read_schema)
    ]
    with naming_bad_file(spark, {"": schema}):
        if (
            flagged_path := reduce(DataFrame.union, flagged_file_dfs)
            .agg(F.min("file_path"))
            .first()[0]
        ):
            enforce_schema(
                spark.read.parquet(unquote(flagged_path)), schema, unquote(flagged_path)
            )
    return df.select([column(name).alias(name, metadata={}) for name in df.columns])


def read_with_schema_guard(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all columns of a table with long strings, failing if any file lacks or mistypes a declared column.

    Long strings have no statistics, so :func:`read_validated` would scan them. Here string columns are validated
    lazily, and the job that reads them fails with the file's path. The other columns are validated eagerly.
    """
    df = spark.read.parquet(path)
    expected_schema = enforce_schema(df, schema, path).schema
    if len(df._jdf.inputFiles()) == 1:
        return df
    string_schema = with_sentinel_defaults(
        StructType(
            [
                field
                for field in expected_schema
                if isinstance(field.dataType, StringType)
            ]
        )
    )
    if non_string_fields := [
        field for field in expected_schema if field.name not in string_schema.names
    ]:
        read_validated(spark, path, StructType(non_string_fields))
    guarded_cols = {
        name: F.when(
            is_missing, F.raise_error(_missing_column_message(f"Column {name}"))
        )
        .otherwise(column(name))
        .alias(name)
        for name, is_missing in zip(
            string_schema.names, _missing_column_conditions(string_schema), strict=True
        )
    }
    read_schema = StructType(
        [
            string_schema[field.name] if field.name in guarded_cols else field
            for field in df.schema
        ]
    )
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .select([guarded_cols.get(name, column(name)) for name in df.columns])
    )


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema that fills any column missing from a file with a sentinel value."""
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel_sql(field.dataType)},
        )
    return read_schema


def fail_on_missing_columns(stream: DataFrame) -> DataFrame:
    """Fail a stream read using :func:`with_sentinel_defaults` when a file is missing a column."""
    has_missing_column = F.array_contains(
        F.array(*_missing_column_conditions(stream.schema)), True
    )
    validated_stream = stream.filter(
        F.assert_true(~has_missing_column, _missing_column_message("A column")).isNull()
    )
    return validated_stream.select(
        [column(name).alias(name, metadata={}) for name in stream.columns]
    )


@contextmanager
def naming_bad_file(
    spark: SparkSession, schemas: dict[str, str | StructType]
) -> Iterator[None]:
    """Convert a file read failure into a :class:`SchemaError` if the file has a schema mismatch.

    ``schemas`` maps file path substrings to their expected schemas.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if path_match := UNREADABLE_FILE_PATTERN.search(str(error)):
            file_path = unquote(path_match[1])
            for schema in (
                schema
                for path_fragment, schema in schemas.items()
                if path_fragment in file_path
            ):
                enforce_schema(spark.read.parquet(file_path), schema, file_path)
        raise


def column(name: str) -> Column:
    """Return a column reference with the name quoted, so dots are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def _missing_column_message(column_label: str) -> Column:
    return F.format_string(
        "%s was missing while reading file %s. ",
        F.lit(column_label),
        "_metadata.file_path",
    )


def _missing_column_conditions(read_schema: StructType) -> list[Column]:
    return [
        column(field.name).eqNullSafe(F.expr(field.metadata["EXISTS_DEFAULT"]))
        for field in read_schema
    ]


def _get_sentinel_sql(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"ARRAY({_get_sentinel_sql(data_type.elementType)})"
    if isinstance(data_type, StructType):
        return f"NAMED_STRUCT({', '.join(f'{field.name!r}, {_get_sentinel_sql(field.dataType)}' for field in data_type)})"
    if isinstance(data_type, DecimalType):
        return f"CAST('-{'9' * data_type.precision}e-{data_type.scale}' AS {data_type.simpleString()})"
    return MISSING_COLUMN_SENTINELS.get(
        type(data_type), f"CAST(NULL AS {data_type.simpleString()})"
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, StructType):
        return isinstance(actual, StructType) and all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in expected
        )
    for type_family in (IntegralType, (FloatType, DoubleType)):
        if isinstance(expected, type_family):
            return isinstance(actual, type_family)
    return actual == expected
