"""Exact maximum inner product search without a cross join of queries and candidates.

Vectors have columns ``id`` and ``features``. A result has one row per query with its ``matches``,
an array of ``id`` and ``score`` sorted by descending score, with ties broken by ascending id.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tastemill.functions.scoring import (
    ROUNDING_TOLERANCE,
    Block,
    best_matches,
    count_ahead,
    wanted_matches,
)
from tastemill.functions.vectors import dot, squared_norm
from tastemill.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    lookup_join,
)
from tastemill.operators.ordering import add_row_number
from tastemill.operators.tiles import Scorer, TileGrid
from tastemill.runtime import repartition_evenly, materialize, locked_cached_property

BLOCK_BYTES = 64 << 20

# Number of targets per query in one pass over the candidates, which bounds the row size.
SWEEP_TARGETS = 1 << 20


class VectorIndex:
    """An index of candidate vectors, built once and reused across searches.

    Candidates are sorted by descending norm and split into blocks of about ``BLOCK_BYTES``.
    Only the first block is broadcast. It gives each query a score threshold, and since a dot product
    cannot exceed the product of the norms (Cauchy-Schwarz), the query is shuffled only to the
    remaining blocks that could reach that threshold. A single-block index skips this second stage.
    """

    def __init__(self, vectors: DataFrame, rank: int):
        self.vectors, self.rank = vectors, rank
        self.n_rows, avg_id_bytes = vectors.agg(
            F.count("*"), F.avg(F.octet_length("id"))
        ).first()
        self._id_bytes = ceil(avg_id_bytes or 0)
        self.block_rows = max(
            1, int(BLOCK_BYTES / (8 * rank + self._id_bytes + ROW_OVERHEAD_BYTES))
        )
        self.is_one_block = self.n_rows <= self.block_rows

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        exclude: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` candidates, omitting the (``id``, ``other``) pairs in ``exclude``.

        If ``decimals`` is set, scores are rounded before they are compared.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        exclusions = None
        if exclude is not None:
            queries = materialize(queries)
            exclusions = self._bans_by_block(exclude, queries)

        def with_exclusions(df: DataFrame) -> DataFrame:
            return (
                df
                if exclusions is None
                else df.join(exclusions, ["id", "cell"], "left")
            )

        def build_scorer(*keep: str) -> tuple[Scorer, StructType]:
            return build_top_k_scorer(queries, k, keep, decimals)

        initial_queries = with_exclusions(
            queries.select("id", "features", F.lit(0).alias("cell"))
        )
        if self.is_one_block:
            return self._score_first_block(initial_queries, *build_scorer("id"))
        initial_results = materialize(
            self._score_first_block(initial_queries, *build_scorer("id", "features"))
        )
        query_blocks = self._further_blocks(
            initial_results.select("id", "features", kth_score(k).alias("floor"))
        )
        remaining_results = self._tiles(
            materialize(with_exclusions(query_blocks))
        ).score(*build_scorer("id"))
        return update_matches(initial_results, remaining_results, k)

    def find_in_top_k(
        self,
        queries: DataFrame,
        k: int,
        wanted: DataFrame,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return the positions of the ``wanted`` (``id``, ``other``) pairs in the results of :meth:`top_k`.

        Each query gets ``found``, an array of one-based ``pos`` and ``id``. Scoring the first block emits only
        those entries. Full top-k lists are built only for queries that the remaining blocks could affect.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        first_block_targets = lookup_join(
            wanted.select("id", "other"), self._cells, "other"
        ).filter("cell = 0")
        targets_by_query = first_block_targets.groupBy("id").agg(
            F.collect_set("other").alias("wanted")
        )
        initial_queries = queries.select("id", "features").join(
            targets_by_query, "id", "left"
        )
        if exclude is not None:
            initial_queries = initial_queries.join(
                self._bans_by_block(exclude, queries).filter("cell = 0"), "id", "left"
            )
        max_norm = None if self.is_one_block else float(self._longest[1:].max())
        found_type = DataType.fromDDL("array<struct<pos: int, id: string>>")
        schema = (
            queries.select("id")
            .schema.add("found", found_type)
            .add("is_settled", "boolean")
        )
        results = self._score_first_block(
            initial_queries,
            partial(wanted_matches, k=k, longest_beyond=max_norm),
            schema,
        )
        if self.is_one_block:
            return results.drop("is_settled")

        results = materialize(results)
        unresolved_queries = queries.join(
            results.filter("not is_settled"), "id", "left_semi"
        )
        matches = one_row_per_match(
            self.top_k(unresolved_queries, k, exclude), "id", "other"
        )
        hits = matches.join(wanted.select("id", "other"), ["id", "other"], "left_semi")
        fallback = hits.groupBy("id").agg(
            F.collect_list(F.struct("pos", F.col("other").alias("id"))).alias("late")
        )
        found = F.when(F.col("is_settled"), F.col("found")).otherwise(
            F.coalesce(F.sort_array("late"), F.array())
        )
        return results.join(fallback, "id", "left").select("id", found.alias("found"))

    def share_ahead(self, targets: DataFrame) -> DataFrame:
        """Return, per query, the ``share`` of all candidates that outscore its targets; ties count as half.

        ``targets`` holds distinct pairs: a query's ``id`` and ``features``, a candidate ``other``,
        the pair's ``weight`` in the query's mean, and ``n_rows``, which is summed in the output.
        A query is scored against each block at most once per ``SWEEP_TARGETS`` targets.
        """
        pairs = lookup_join(
            targets,
            self.vectors.selectExpr("id as other", "features as other_features"),
            "other",
        )
        sweeps = (
            targets.groupBy("id")
            .agg(F.ceil(F.count("*") / SWEEP_TARGETS).alias("n_sweeps"))
            .filter("n_sweeps > 1")
        )
        sweep_id = F.pmod(F.hash("other"), F.coalesce("n_sweeps", F.lit(1)))
        score = dot("features", "other_features", self.rank)
        norm_product = F.sqrt(
            squared_norm("features", self.rank)
            * squared_norm("other_features", self.rank)
        )
        tolerance = norm_product * self.rank * ROUNDING_TOLERANCE
        target = F.struct(
            (score - tolerance).alias("low"),
            (score + tolerance).alias("high"),
            "weight",
        )
        queries = materialize(
            lookup_join(pairs, sweeps, "id", "left")
            .withColumns({"target": target, "sweep": sweep_id})
            .groupBy("id", "sweep")
            .agg(
                F.first("features").alias("features"),
                F.collect_list("target").alias("targets"),
                F.min("target.low").alias("floor"),
                F.sum("weight").alias("weight"),
                F.sum("n_rows").alias("n_rows"),
            )
        )
        scoring_args = (
            count_ahead,
            queries.select("id").schema.add("ahead", "double"),
            ("id", "sweep"),
        )
        counts = self._score_first_block(queries, *scoring_args)
        if not self.is_one_block:
            counts = counts.unionByName(
                self._tiles(self._further_blocks(queries)).score(*scoring_args)
            )
        share = F.sum("ahead") / F.sum("weight") / self.n_rows
        return (
            counts.unionByName(
                queries.select("id", "weight", "n_rows"), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(F.sum("n_rows").alias("n_rows"), share.alias("share"))
        )

    @locked_cached_property
    def _blocks(self) -> DataFrame:
        """The candidates with columns ``id``, ``features`` and ``cell`` (the block number)."""
        vectors = self.vectors.select("id", "features")
        if self.is_one_block:
            return vectors.withColumn("cell", F.lit(0))
        # Sort oversized ids last to keep the broadcast block within twice its nominal size.
        order_by = [
            F.octet_length("id") > 2 * self._id_bytes,
            F.desc("squared_length"),
            "id",
        ]
        with_norms = vectors.withColumn(
            "squared_length", squared_norm("features", self.rank)
        )
        block_id = F.floor(F.col("place") / self.block_rows).cast("int")
        return add_row_number(with_norms, order_by, "place").select(
            "id", "features", block_id.alias("cell")
        )

    @locked_cached_property
    def _cells(self) -> DataFrame:
        """Lookup table from candidate id (``other``) to block number (``cell``)."""
        block_lookup = self._blocks.select(F.col("id").alias("other"), "cell")
        return broadcast_if_small(
            block_lookup, self.n_rows * (self._id_bytes + ROW_OVERHEAD_BYTES)
        )

    @locked_cached_property
    def _first_block(self) -> Broadcast:
        candidates = self._blocks.filter(F.col("cell") == 0).drop("cell").toArrow()
        return self.vectors.sparkSession.sparkContext.broadcast(
            tuple(Block.of(candidates, self.rank))
        )

    @locked_cached_property
    def _longest(self) -> np.ndarray:
        """The maximum vector norm in each block."""
        max_norms = self._blocks.groupBy("cell").agg(
            F.sqrt(F.max(squared_norm("features", self.rank)))
        )
        return np.array([norm for _, norm in sorted(max_norms.collect())])

    def _bans_by_block(self, exclude: DataFrame, queries: DataFrame) -> DataFrame:
        """Group excluded candidates by query and block, so that each list is bounded by the block size."""
        # Deduplicate pairs first; otherwise every task would send a skewed query's set to one reducer.
        pairs = exclude.select("id", "other").distinct()
        query_pairs = lookup_join(
            pairs, broadcast_if_small(queries.select("id")), "id", "left_semi"
        )
        with_blocks = lookup_join(query_pairs, self._cells, "other")
        exclusions = with_blocks.groupBy("id", "cell").agg(
            F.collect_list("other").alias("exclude")
        )
        return exclusions if self.is_one_block else materialize(exclusions)

    def _score_first_block(
        self,
        queries: DataFrame,
        scorer: Scorer,
        schema: StructType,
        query_key: tuple[str, ...] = ("id",),
    ) -> DataFrame:
        first_block = self._first_block

        def score_batches(batches):
            block = Block(*first_block.value)
            for batch in batches:
                for scored in scorer(pa.table(batch), block):
                    yield from scored.to_batches()

        return repartition_evenly(queries, *query_key).mapInArrow(score_batches, schema)

    def _further_blocks(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every remaining block that could reach its score threshold, ``floor``."""
        return (
            queries.withColumn("length", F.sqrt(squared_norm("features", self.rank)))
            .select("*", F.posexplode(F.lit(self._longest)).alias("cell", "longest"))
            .filter(
                (F.col("cell") > 0)
                & (F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("floor"))
            )
            .drop("length", "longest")
        )

    def _tiles(self, query_blocks: DataFrame) -> TileGrid:
        return TileGrid(query_blocks, self._blocks, self.rank, self.block_rows)


def build_top_k_scorer(
    queries: DataFrame, k: int, keep: tuple[str, ...], decimals: int | None = None
) -> tuple[Scorer, StructType]:
    """Return a scorer that emits each query's ``keep`` columns and top ``k`` matches, and its output schema."""
    matches_type = DataType.fromDDL("array<struct<id: string, score: double>>")
    scorer = partial(best_matches, k=k, keep=list(keep), decimals=decimals)
    return scorer, queries.select(*keep).schema.add("matches", matches_type)


def kth_score(k: int) -> Column:
    """Return the score threshold for the top ``k`` ``matches``, or -inf if there are fewer than ``k``."""
    return F.coalesce(F.get("matches", k - 1)["score"], F.lit(float("-inf")))


def merge_matches(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-tile matches into its overall top ``k``."""
    all_matches = F.flatten(F.collect_list("matches"))
    sort_keys = F.transform(
        all_matches,
        lambda match: F.struct((-match.score).alias("loss"), match.id.alias("id")),
    )
    top_matches = F.transform(
        F.slice(F.sort_array(sort_keys), 1, k),
        lambda match: F.struct(match.id.alias("id"), (-match.loss).alias("score")),
    )
    return partial_results.groupBy(partial_results.drop("matches").columns).agg(
        top_matches.alias("matches")
    )


def update_matches(results: DataFrame, new_results: DataFrame, k: int) -> DataFrame:
    """Merge the matches in ``new_results``, which are usually empty, into each query's top ``k``."""
    return merge_matches(
        results.select("id", "matches").unionByName(
            new_results.filter(F.size("matches") > 0)
        ),
        k,
    )


def one_row_per_match(
    results: DataFrame, query_col: str, match: str, score: str = "score"
) -> DataFrame:
    """Explode ``matches`` into rows with the given column names and a one-based ``pos``."""
    exploded = results.select("id", F.posexplode("matches").alias("offset", "match"))
    return exploded.select("id", F.col("offset") + 1, "match.id", "match.score").toDF(
        query_col, "pos", match, score
    )
