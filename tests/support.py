"""Helpers for comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastemill.runtime import run_concurrently, create_local_dataframe
from tastemill.sources.tables import PLAY_COUNTS_SCHEMA
from tastemill.sql_texts import collect_sql_statements
from tests.datasets import SCHEMAS


class Stopped(Exception):
    """Raised by a test to simulate a job being killed."""


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def create_plays_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, PLAY_COUNTS_SCHEMA)


def create_vectors_df(spark: SparkSession, vectors: dict[str, np.ndarray]) -> DataFrame:
    return create_local_dataframe(
        spark, vectors.items(), "id string, features array<double>"
    )


def collect_vectors(df: DataFrame) -> dict[str, np.ndarray]:
    return {
        vector_id: np.array(features)
        for vector_id, features in collect_rows(df.select("id", "features"))
    }


def inject_failure_at_call(
    monkeypatch, target, name: str, fatal_call: int | None
) -> list:
    """Patch a function to raise ``Stopped`` on call ``fatal_call``, simulating a killed job. Return the call log."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == fatal_call:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def record_calls(monkeypatch, target, name: str) -> list:
    return inject_failure_at_call(monkeypatch, target, name, fatal_call=None)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> np.ndarray:
    """Run ``action`` in a local session and return the bytes read and written for files and checkpoints."""

    def get_io_totals() -> np.ndarray:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return np.sum(
            [
                (counter.getBytesRead(), counter.getBytesWritten())
                for counter in counters
            ],
            axis=0,
        )

    before = get_io_totals()
    action()
    return get_io_totals() - before


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 2e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result matches the output of its reference SQL in DuckDB."""
    assert_equals_statement(
        result_df, collect_sql_statements()[job_name], data_dir, SCHEMAS
    )


def assert_equals_statement(
    result_df: DataFrame, statement: str, data_dir: str, tables: Iterable[str]
) -> None:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def check_concurrently(spark: SparkSession, check: Callable, cases: Iterable) -> None:
    """Run a check on all cases concurrently, since a job on tiny data leaves most cores idle."""

    def check_case(case) -> None:
        try:
            check(case)
        except Exception as error:
            error.add_note(f"Failed for {case}")
            raise

    run_concurrently(spark, check_case, cases)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
