"""Versioned Parquet tables with atomic commits.

Spark writes rows to a new folder under ``parts/``. They become visible only once a record in ``versions/``
lists that part, so readers see the latest committed version even if a writer fails. Nothing is
overwritten. A writer deletes only parts that it wrote itself, in the same run, and has since compacted.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.runtime import resolve_hadoop_path, create_local_dataframe
from tastemill.sources.journal import Journal

# Number of parts at one level that are compacted into a single part at the next. Both the part count
# and write amplification then grow logarithmically with the number of writes.
FAN_IN = 8

# Compacted parts are retained for this many more versions so that in-flight reads can finish.
RETAINED_VERSIONS = 100


class MergeRule(NamedTuple):
    """Defines how rows with the same ``key`` are merged, using an SQL aggregate per non-key column.

    An aggregate must accept its own results as input, as ``sum`` and ``max`` do.
    """

    key: list[str]
    aggregates: dict[str, str]

    @classmethod
    def distinct(cls, key: list[str]) -> "MergeRule":
        """Create a rule that keeps only the distinct keys."""
        return cls(key, {})

    @classmethod
    def summing(cls, key: list[str], *columns: str) -> "MergeRule":
        """Create a rule that sums ``columns`` per key."""
        return cls(key, {name: f"sum({name})" for name in columns})

    @classmethod
    def newest(cls, key: list[str], *columns: str, by: Sequence[str]) -> "MergeRule":
        """Create a rule that keeps ``columns`` from the latest row per key, ordered by the ``by`` columns."""
        return cls(
            key, {name: f"max_by({name}, struct({', '.join(by)}))" for name in columns}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        agg_exprs = [
            F.expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        ]
        return (
            df.groupBy(self.key).agg(*agg_exprs)
            if agg_exprs
            else df.select(self.key).distinct()
        )


class Part(NamedTuple):
    """A folder of Parquet files and its compaction level."""

    name: str
    level: int = 0


class Version(NamedTuple):
    """A table snapshot. Version 0 is the state before the first write."""

    number: int
    parts: list[Part]
    schema: StructType | None
    merge: MergeRule | None
    notes: dict


class VersionedTable:
    """A table in which every replace, append or upsert atomically commits a new version.

    Readers need only the folder. For writers, ``merge`` makes it a keyed table: an upsert then
    writes only the changed keys, and uncompacted parts are merged on read. ``schema``
    lets a table be read before its first write. ``sort_by`` sorts the rows within each file to
    enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType | None = None,
        merge: MergeRule | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self._sort_by = sort_by
        self._journal = Journal(spark, f"{folder}/versions")
        self._last_listed: dict[Part, int] = {}

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of the given version, by default the latest."""
        version_number = (
            len(self._journal) if version_number is None else version_number
        )
        if version_number == 0:
            return Version(0, [], self._schema, self.merge, {})
        record = self._journal.read(version_number)
        parts = [Part(**part) for part in record["parts"]]
        merge_rule = record["merge"] and MergeRule(**record["merge"])
        return Version(
            version_number,
            parts,
            StructType.fromJson(record["schema"]),
            merge_rule,
            record["notes"],
        )

    def read(self, version_number: int | None = None, merged: bool = True) -> DataFrame:
        """Read a snapshot of the given version, by default the latest; later writes are not visible.

        Pass ``merged=False`` to avoid a shuffle if multiple rows per key are acceptable.
        """
        version = self.version(version_number)
        if version.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        df = self.scan(version.parts, version.schema)
        return (
            version.merge.apply(df)
            if merged and version.merge and len(version.parts) > 1
            else df
        )

    def replace(
        self, df: DataFrame, notes: dict | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Replace the table contents with ``df`` and return the new version number."""
        return self.commit([self.write_part(df, partition_by)], df.schema, notes)

    def upsert(self, df: DataFrame, notes: dict | None = None) -> int:
        """Upsert ``df``, or append it if the table has no key, and return the new version number."""
        base_version = self.version()
        retained_parts, level = base_version.parts, 0
        while sum(part.level == level for part in retained_parts) >= FAN_IN - 1:
            retained_parts = [part for part in retained_parts if part.level != level]
            level += 1
        if parts_to_compact := [
            part for part in base_version.parts if part not in retained_parts
        ]:
            df = self.scan(parts_to_compact, base_version.schema).unionByName(df)
        if self.merge:
            df = self.merge.apply(df)
        part = self.write_part(df)._replace(level=level)
        version_number = self.commit(
            [*retained_parts, part], df.schema, notes, after=base_version.number
        )
        self._last_listed |= dict.fromkeys(
            [part, *self._last_listed.keys() & retained_parts], version_number
        )
        self._remove_expired(version_number)
        return version_number

    def write_part(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Part:
        """Write ``df`` as a new part, which is not visible to readers until it is committed."""
        part = Part(uuid.uuid4().hex)
        output_df = df.sortWithinPartitions(self._sort_by) if self._sort_by else df
        output_df.write.partitionBy(*partition_by).parquet(self._path(part))
        return part

    def commit(
        self,
        parts: list[Part],
        schema: StructType,
        notes: dict | None = None,
        after: int | None = None,
    ) -> int:
        """Commit a new version consisting of exactly ``parts`` and return its number."""
        record = {
            "parts": [part._asdict() for part in parts],
            "schema": schema.jsonValue(),
            "merge": self.merge and self.merge._asdict(),
            "notes": notes or {},
        }
        return self._journal.append(record, after)

    def scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        """Read the given parts without merging their rows."""
        if not parts:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self._path, parts))
            .select(schema.names)
        )

    def _remove_expired(self, version_number: int) -> None:
        """Delete this writer's own parts that no retained version references."""
        for part in [
            part
            for part, last_version in self._last_listed.items()
            if last_version < version_number - RETAINED_VERSIONS
        ]:
            fs, hadoop_path = resolve_hadoop_path(self.spark, self._path(part))
            fs.delete(hadoop_path, True)
            del self._last_listed[part]

    def _path(self, part: Part) -> str:
        return f"{self.folder}/parts/{part.name}"
