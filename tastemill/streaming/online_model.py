"""A factor model updated incrementally from micro-batches of plays. Cost scales with batch size, not model size.

Each user in a batch is re-solved from their own play history. A track may have millions of listeners, so it is
solved from stored sums instead. These sums stay exact: when a user is updated, their old contribution to each of
their tracks' sums is subtracted and the new one is added. The two Gram matrices are maintained in the same way.
"""

from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.factor_model import FactorModel
from tastemill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_table_bytes,
)
from tastemill.operators.least_squares import (
    Histories,
    merge_partial_sums,
    gram_matrix,
    row_evidence,
    solve_sums,
)
from tastemill.operators.plays import pair_totals
from tastemill.runtime import ScratchStorage, run_concurrently
from tastemill.sides import PAIR, SIDES, TRACK, USER, Side
from tastemill.sources.versioned import MergeRule
from tastemill.streaming.batches import IdempotentBatchTable, UpsertTable
from tastemill.streaming.keyed import BucketedTable


class OnlineModel:
    """Model state persisted in ``folder``: play counts by user, sums by track, and user and track vectors."""

    def __init__(
        self, base_model: FactorModel, train: DataFrame, folder: str, reg: float
    ):
        spark = train.sparkSession
        self.rank, self.reg = base_model.rank, reg

        def compute_initial_sums() -> DataFrame:
            return self._track_sums(
                pair_totals(train), base_model.vectors(USER), scratch
            )

        def create_upsert_table(name: str, key: str, values: str) -> UpsertTable:
            return UpsertTable(
                spark,
                f"{folder}/{name}",
                f"bucket int, {key}",
                values,
                sort_by="bucket",
            )

        counts = IdempotentBatchTable(
            spark,
            f"{folder}/counts",
            "bucket int, user_id string, track_id string, count bigint",
            MergeRule.summing(["bucket", *PAIR], "count"),
            sort_by="bucket",
        )
        sums = create_upsert_table(
            "sums",
            "id string",
            "n_positive bigint, n_rows bigint, features array<double>",
        )
        vectors = create_upsert_table(
            "result", "side string, id string", "features array<float>"
        )
        table_specs = [
            (
                f"{folder}/start/counts",
                "user_id",
                lambda: train.select(*PAIR, "count"),
                counts,
            ),
            (f"{folder}/start/sums", "id", compute_initial_sums, sums),
            (
                f"{folder}/start/vectors",
                "id",
                lambda: base_model.to_table().drop("code"),
                vectors,
            ),
        ]
        with closing(ScratchStorage()) as scratch:
            state_tables = run_concurrently(
                spark, lambda spec: BucketedTable(spark, *spec), table_specs
            )
        self._counts, self._sums, self._vectors = state_tables
        self._grams = vectors.version().notes.get("grams") or [
            gram_matrix(_select_side_vectors(self._vectors.start, side), self.rank)
            for side in SIDES
        ]

    def learn(self, plays: DataFrame, batch_id: int) -> None:
        """Update the user vectors, then the track vectors, for a batch of play events. Replays are no-ops."""
        if not self._vectors.changes.has(batch_id):
            with closing(ScratchStorage()) as scratch:
                self._learn(plays, batch_id, scratch)

    def to_table(self) -> DataFrame:
        """Return all vectors with the ``batch_id`` of their latest update, or null if never updated."""
        updated = self._vectors.changes.read()
        unchanged = self._vectors.start.join(updated, ["side", "id"], "left_anti")
        return updated.unionByName(unchanged, allowMissingColumns=True).drop("bucket")

    def _learn(self, plays: DataFrame, batch_id: int, scratch: ScratchStorage) -> None:
        batch_users, batch_tracks = (plays.select(side.id).distinct() for side in SIDES)
        increments = plays.select(*PAIR, F.lit(1).alias("count"))
        history = self._counts.before(batch_id, batch_users, merged=False).withColumn(
            "old_count", F.col("count")
        )
        by_pair = history.unionByName(increments, allowMissingColumns=True).groupBy(
            PAIR
        )
        counts = scratch.save(
            by_pair.agg(*(F.sum(name).alias(name) for name in ("count", "old_count")))
        )
        old_counts = counts.select(*PAIR, F.col("old_count").alias("count")).filter(
            "count is not null"
        )
        affected_tracks = scratch.save(counts.select(TRACK.id).distinct())
        old_vectors = scratch.save(
            self._vectors.before(
                batch_id, batch_users.union(affected_tracks).distinct()
            )
        )
        old_users, old_tracks = (
            _select_side_vectors(old_vectors, side) for side in SIDES
        )
        user_gram, track_gram = map(np.array, self._grams)

        n_bytes = estimate_table_bytes(old_tracks)
        known_tracks = broadcast_if_small(
            old_tracks.select(F.col("id").alias("other")), n_bytes
        )
        with closing(
            Histories(
                lookup_join(_evidence(counts), known_tracks, "other", "left_semi"),
                self.rank,
            )
        ) as histories:
            new_users = _cast_to_storage_schema(
                histories.solve(old_tracks, self.rank, self.reg, n_bytes, track_gram)
            )
        user_gram += self._gram_change(old_users, new_users)

        additions = self._track_sums(counts.drop("old_count"), new_users, scratch)
        retractions = self._track_sums(old_counts, old_users, scratch, -1)
        old_sums = self._sums.before(batch_id, affected_tracks).drop("batch_id")
        sums = scratch.save(
            merge_partial_sums(additions.unionByName(retractions).unionByName(old_sums))
        )
        solvable_sums = lookup_join(
            sums.filter("n_rows > 0"), batch_tracks.toDF("id"), "id", "left_semi"
        )
        new_tracks = scratch.save(
            _cast_to_storage_schema(solve_sums(solvable_sums, user_gram, self.reg))
        )
        track_gram += self._gram_change(old_tracks, new_tracks)

        self._counts.apply(batch_id, increments)
        self._sums.apply(batch_id, sums)
        new_vectors = new_users.withColumn("side", F.lit(USER.name)).union(
            new_tracks.withColumn("side", F.lit(TRACK.name))
        )
        grams = [user_gram.tolist(), track_gram.tolist()]
        self._vectors.apply(batch_id, new_vectors, grams=grams)
        self._grams = grams

    def _track_sums(
        self,
        counts: DataFrame,
        user_vectors: DataFrame,
        scratch: ScratchStorage,
        sign: int = 1,
    ) -> DataFrame:
        """Return the per-track sums contributed by users that have a vector, multiplied by ``sign``."""
        with closing(ScratchStorage()) as staging:
            matched_counts = staging.save(
                lookup_join(
                    counts,
                    user_vectors.select(F.col("id").alias(USER.id)),
                    USER.id,
                    "left_semi",
                )
            )
            with closing(
                Histories(_evidence(matched_counts, sign), self.rank)
            ) as histories:
                return scratch.save(
                    histories.filled().sums_of_others(user_vectors, self.rank)
                )

    def _gram_change(
        self, old_vectors: DataFrame, new_vectors: DataFrame
    ) -> np.ndarray:
        return gram_matrix(new_vectors, self.rank) - gram_matrix(
            old_vectors.join(new_vectors, "id", "left_semi"), self.rank
        )


def _evidence(counts: DataFrame, sign: int = 1) -> DataFrame:
    """Return the users' least-squares terms multiplied by ``sign``. Expects one row per user-track pair."""
    terms = (
        (sign * term).alias(name) for name, term in row_evidence(F.col("count")).items()
    )
    return counts.select(
        F.col(USER.id).alias("id"), F.col(TRACK.id).alias("other"), *terms
    )


def _select_side_vectors(vectors: DataFrame, side: Side) -> DataFrame:
    return vectors.filter(F.col("side") == side.name).select("id", "features")


def _cast_to_storage_schema(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", F.col("features").cast("array<float>"))
