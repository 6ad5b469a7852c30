"""Spark runtime utilities: session setup, shared storage and concurrent execution."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str = "tastemill") -> SparkSession:
    """Return the session for a command-line run. Master and resource settings come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tastemill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Log and return a job's output directory: ``output`` if given, otherwise a unique path in shared storage."""
    folder = (
        output or f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    )
    logger.info("Output folder for %s: %s", name, folder)
    return folder


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that executor loss cannot change the result.

    Upstream shuffle files are cleaned up immediately; Spark would otherwise keep them until garbage collection.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    rows._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(False)
    return checkpointed


class ScratchStorage:
    """Tracks temporary checkpoints and broadcast variables, and cleans them up on close."""

    def __init__(self):
        self._saved: list[DataFrame] = []
        self._sent: list[Broadcast] = []

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with :func:`materialize`. The result must not be read after :meth:`close`."""
        self._saved.append(checkpointed := materialize(rows))
        return checkpointed

    def broadcast(self, rows: DataFrame) -> Broadcast:
        """Broadcast a small DataFrame to all Python workers as an Arrow table."""
        self._sent.append(
            broadcast_table := rows.sparkSession.sparkContext.broadcast(rows.toArrow())
        )
        return broadcast_table

    def close(self) -> None:
        """Destroy the broadcasts and delete the checkpoints created by this instance."""
        while self._sent:
            self._sent.pop().destroy()
        while self._saved:
            checkpointed = self._saved.pop()
            checkpoint_file = (
                checkpointed._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            fs, path = resolve_hadoop_path(checkpointed.sparkSession, checkpoint_file)
            fs.delete(path, True)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for stages with a high per-row cost.

    Adaptive query execution sizes partitions by bytes and would give such stages too few tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def repartition_evenly(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition rows by ``key_cols`` into :func:`get_task_count` partitions."""
    # Hash the key: Spark optimises away a repartition on the preceding join key, and may then coalesce all partitions.
    return rows.repartition(get_task_count(rows.sparkSession), F.xxhash64(*key_cols))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert a few Python rows to a local relation, which Spark reads without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return a DataFrame with one string column and one row per value."""
    return create_local_dataframe(
        spark, [(value,) for value in values], f"{column} string"
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 6,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    This lets one item's stages use the cores left idle by another item's straggler tasks.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others wait."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
