"""The serving table of per-user recommendations, built in resumable shards and published atomically."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.factor_model import FactorModel
from tastemill.operators.sampling import fingerprint
from tastemill.sides import USER
from tastemill.sources.journal import Journal
from tastemill.sources.versioned import Part, VersionedTable

# An interrupted run loses at most one shard of work.
USERS_PER_SHARD = 20_000_000
MIN_SHARDS = 2

SCHEMA = (
    "user_id string, track_ids array<string>, first_score double, last_score double"
)


class ServingTable:
    """One row per user with ``track_ids`` in descending score order, plus ``first_score`` and ``last_score``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder)
        self._finished_shards = Journal(spark, f"{folder}/shards")

    def publish(self, model: FactorModel, k: int) -> None:
        """Replace the table with each user's top ``k``; readers see the old version until all shards are written.

        Completed shards are checkpointed under a fingerprint of the model. A restarted run reuses them,
        while a run with a different model or ``k`` ignores them.
        """
        users = model.vectors(USER)
        n_shards = max(MIN_SHARDS, ceil(users.count() / USERS_PER_SHARD))
        release_id = f"{fingerprint(model.to_table())}-top{k}-of{n_shards}"
        parts_by_shard = {
            record["shard"]: Part(record["part"])
            for record in self._finished_shards.read_all()
            if record["release"] == release_id
        }
        for shard in sorted(set(range(n_shards)) - set(parts_by_shard)):
            shard_users = users.filter(F.pmod(F.xxhash64("id"), n_shards) == shard)
            parts_by_shard[shard] = self._table.write_part(
                _build_serving_rows(model, shard_users, k)
            )
            self._finished_shards.append(
                {
                    "release": release_id,
                    "shard": shard,
                    "part": parts_by_shard[shard].name,
                }
            )
        self._table.commit(
            list(parts_by_shard.values()),
            StructType.fromDDL(SCHEMA),
            {"release": release_id},
        )

    def read(self) -> DataFrame:
        """Return the most recently published recommendations."""
        return self._table.read()


def _build_serving_rows(model: FactorModel, users: DataFrame, k: int) -> DataFrame:
    return (
        model.catalogue.top_k(users, k)
        .filter(F.size("matches") > 0)
        .select(
            F.col("id").alias("user_id"),
            F.col("matches.id").alias("track_ids"),
            F.element_at("matches", 1)["score"].alias("first_score"),
            F.element_at("matches", -1)["score"].alias("last_score"),
        )
    )
