"""Sequentially numbered JSON records, written atomically to any Hadoop file system."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tastemill.runtime import resolve_hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Another writer has already committed a record with this sequence number."""


class Journal:
    """An append-only log of small records, numbered from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files, self._root = resolve_hadoop_path(spark, folder)

    def __len__(self) -> int:
        # Sequence numbers are contiguous, so binary search finds the last one without listing a large directory.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has(n),
        )

    def read(self, seq_num: int) -> dict:
        """Return the record with the given sequence number."""
        stream = self._files.open(self._path(seq_num))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def read_all(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self.read(seq_num) for seq_num in range(1, len(self) + 1)]

    def append(self, record: dict, after: int | None = None) -> int:
        """Append a record and return its sequence number. Fail if ``after`` is given and is no longer the latest."""
        seq_num = (len(self) if after is None else after) + 1
        temp_path = self._root.suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._has(seq_num) or not self._files.rename(temp_path, self._path(seq_num)):
            raise ConcurrentWriteError(f"{self.folder} already has a record {seq_num}")
        return seq_num

    def _has(self, seq_num: int) -> bool:
        return self._files.exists(self._path(seq_num))

    def _path(self, seq_num: int):
        return self._root.suffix(f"/{seq_num:010d}.json")
