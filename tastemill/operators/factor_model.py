"""Matrix factorisation model that scores a user-track pair by the dot product of their vectors."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import REG
from tastemill.functions.vectors import dot, squared_norm
from tastemill.operators.joins import semi_join, lookup_join, estimate_table_bytes
from tastemill.operators.least_squares import Histories, aggregate_evidence, gram_matrix
from tastemill.operators.search import VectorIndex, one_row_per_match
from tastemill.runtime import materialize, locked_cached_property
from tastemill.sides import PAIR, SIDES, TRACK, USER, Side


@dataclass(frozen=True)
class FactorModel:
    """User and track factor tables, each with id, code and ``features``. All methods use the original ids."""

    users: DataFrame
    tracks: DataFrame
    rank: int

    def factors(self, side: Side) -> DataFrame:
        """Return the factor table for ``side``."""
        return self.users if side == USER else self.tracks

    def vectors(self, side: Side) -> DataFrame:
        """Return the factors for ``side`` as ``id`` and ``features``."""
        return self.factors(side).select(F.col(side.id).alias("id"), "features")

    def to_table(self) -> DataFrame:
        """Return both sides as rows of ``side``, ``id``, ``code`` and ``features``."""
        users, tracks = (
            self.factors(side).select(F.lit(side.name), side.id, side.code, "features")
            for side in SIDES
        )
        return users.union(tracks).toDF("side", "id", "code", "features")

    @classmethod
    def from_table(cls, table: DataFrame, rank: int) -> "FactorModel":
        """Rebuild a model from the output of :meth:`to_table`."""
        users, tracks = (
            table.filter(F.col("side") == side.name).selectExpr(
                f"id as {side.id}", f"code as {side.code}", "features"
            )
            for side in SIDES
        )
        return cls(users, tracks, rank)

    @locked_cached_property
    def catalogue(self) -> VectorIndex:
        """The track vector index, built once and reused across searches."""
        return VectorIndex(self.vectors(TRACK), self.rank)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's unclipped ``prediction``, dropping pairs that the model cannot score."""
        return self._score(pairs, "inner").select(*pairs.columns, "prediction")

    def predict_or_mark(self, pairs: DataFrame) -> DataFrame:
        """Add ``status`` ('scored', 'cold_user' or 'cold_track') and ``prediction`` (null for cold-start pairs)."""
        status = (
            F.when(F.col("user_features").isNull(), "cold_user")
            .when(F.col("track_features").isNull(), "cold_track")
            .otherwise("scored")
        )
        return self._score(pairs, "left").select(
            *pairs.columns, status.alias("status"), "prediction"
        )

    def recommend(
        self, k: int, users: DataFrame | None = None, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``k`` tracks as rows of ``user_id``, ``pos``, ``track_id`` and ``score``.

        ``users`` selects the users to recommend for (all by default); users without a vector are omitted.
        ``exclude`` holds pairs that must not be recommended. Ties are broken by ascending track id.
        """
        return explode_recommendations(self.recommend_lists(k, users, exclude))

    def recommend_lists(
        self, k: int, users: DataFrame | None = None, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`recommend`, with one row of ``track_ids`` and ``scores`` per user."""
        return self.lists_for(
            self.users if users is None else semi_join(self.users, users, "user_id"),
            k,
            exclude,
        )

    def lists_for(
        self, users: DataFrame, k: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`recommend_lists`, using the ``features`` supplied in ``users``."""
        queries = users.select(F.col("user_id").alias("id"), "features")
        top_matches = self.catalogue.top_k(
            queries, k, _rename_ids_for_side(USER, exclude)
        )
        return top_matches.select("id", "matches.id", "matches.score").toDF(
            "user_id", "track_ids", "scores"
        )

    def find_in_lists(
        self,
        k: int,
        users: DataFrame,
        pairs: DataFrame,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`recommend_lists`, keeping only the entries in ``pairs``, as ``hits`` and ``hit_tracks``."""
        queries = semi_join(self.users, users, "user_id").select(
            F.col("user_id").alias("id"), "features"
        )
        hits = self.catalogue.find_in_top_k(
            queries,
            k,
            _rename_ids_for_side(USER, pairs),
            _rename_ids_for_side(USER, exclude),
        )
        return hits.select("id", "found.pos", "found.id").toDF(
            "user_id", "hits", "hit_tracks"
        )

    def audiences(self, k: int, exclude: DataFrame | None = None) -> DataFrame:
        """Return each track's top ``k`` users as ``track_id``, ``pos``, ``user_id`` and ``score``."""
        user_index = VectorIndex(self.vectors(USER), self.rank)
        top_matches = user_index.top_k(
            self.vectors(TRACK), k, _rename_ids_for_side(TRACK, exclude)
        )
        return one_row_per_match(top_matches, "track_id", "user_id")

    def percentile_ranks(self, held_out: DataFrame) -> DataFrame:
        """Return the fraction of the catalogue scored above each user's played tracks, weighted by play count."""
        targets = (
            held_out.filter(F.col("count") > 0)
            .groupBy(F.col("user_id").alias("id"), F.col("track_id").alias("other"))
            .agg(
                F.sum(F.col("count").cast("double")).alias("weight"),
                F.count("*").alias("n_rows"),
            )
        )
        percentiles = self.catalogue.share_ahead(
            lookup_join(targets, self.vectors(USER), "id")
        )
        return percentiles.toDF("user_id", "n_rows", "percentile_rank")

    def loss(self, plays: DataFrame, reg: float = REG) -> DataFrame:
        """Return the implicit-feedback objective over all pairs, observed or not, and its three terms.

        The sum of squared scores over all pairs is the inner product of the two Gram matrices, so
        only the observed pairs need to be scored.
        """
        user_gram, track_gram = (
            gram_matrix(self.factors(side), self.rank) for side in SIDES
        )
        score = F.col("prediction")
        observed_loss = (
            F.col("target") * (1 - 2 * score) + F.col("weight") * score * score
        )
        squared_norms = squared_norm("user_features", self.rank) + squared_norm(
            "track_features", self.rank
        )
        terms = self._score(
            aggregate_evidence(plays, PAIR, F.col("count")), "inner"
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            F.lit(float((user_gram * track_gram).sum())).alias("all_pairs_loss"),
            F.sum(observed_loss).alias("observed_loss"),
            (reg * F.sum(F.col("n_positive") * squared_norms)).alias("penalty"),
        )
        return terms.fillna(0).withColumn(
            "loss", F.expr("all_pairs_loss + observed_loss + penalty")
        )

    def fold_in(self, plays: DataFrame, side: Side, reg: float = REG) -> DataFrame:
        """Fit a vector for each ``side`` id in ``plays``, holding the opposite side's factors fixed.

        Only rows whose opposite id has a vector are used; ``n_rows`` counts those rows.
        """
        fixed_factors = self.vectors(side.opposite)
        evidence = aggregate_evidence(plays, PAIR, F.col("count"))
        matched_evidence = materialize(
            lookup_join(
                evidence, self.factors(side.opposite), side.opposite.id, "left_semi"
            )
        )
        with closing(
            Histories(_rename_ids_for_side(side, matched_evidence), self.rank)
        ) as histories:
            solved = histories.solve(
                fixed_factors, self.rank, reg, estimate_table_bytes(fixed_factors)
            )
        return solved.select(F.col("id").alias(side.id), "features", "n_rows")

    def unknown(self, df: DataFrame, side: Side) -> DataFrame:
        """Return the rows whose ``side`` id has no vector in the model."""
        return lookup_join(df, self.factors(side), side.id, "left_anti")

    def _score(self, pairs: DataFrame, how: str) -> DataFrame:
        for side in SIDES:
            vectors = self.factors(side).select(
                side.id, F.col("features").alias(f"{side.name}_features")
            )
            pairs = lookup_join(pairs, vectors, side.id, how)
        return pairs.withColumn(
            "prediction", dot("user_features", "track_features", self.rank)
        )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode ``track_ids`` and ``scores`` into rows of ``user_id``, 1-based ``pos``, ``track_id`` and ``score``."""
    entries = recommendations.select(
        "user_id", "scores", F.posexplode("track_ids").alias("offset", "track_id")
    )
    offset = F.col("offset")
    return entries.select(
        "user_id",
        (offset + 1).alias("pos"),
        "track_id",
        F.col("scores")[offset].alias("score"),
    )


def explode_vectors(vectors: DataFrame, decimals: int) -> DataFrame:
    """Explode ``features`` into rows of 0-based ``dim`` and rounded ``value``."""
    columns = [
        F.posexplode(name).alias("dim", "value") if name == "features" else name
        for name in vectors.columns
    ]
    return vectors.select(columns).withColumn("value", F.round("value", decimals))


def _rename_ids_for_side(side: Side, pairs: DataFrame | None) -> DataFrame | None:
    """Rename the side's id column to ``id`` and the opposite side's to ``other``."""
    return (
        None
        if pairs is None
        else pairs.withColumnsRenamed({side.id: "id", side.opposite.id: "other"})
    )
