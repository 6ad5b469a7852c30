"""Cogroup queries with the candidates in their cell, in tiles of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tastemill.functions.scoring import Block
from tastemill.operators.joins import apply_to_cogroups
from tastemill.runtime import create_local_dataframe, get_task_count

TILE_QUERIES = 4096

# Queries may have array columns, such as ids to exclude. This many elements add the load of one query.
ENTRIES_PER_QUERY = 256

Scorer = Callable[[pa.Table, Block], Iterator[pa.Table]]


class TileGrid:
    """A tiling of queries and candidates, both with ``id``, ``features`` and a ``cell`` of bounded cardinality.

    A cell that is too large on either side is split into a grid, with queries hash-partitioned across the
    rows and candidates across the columns. This bounds the load per task even if all data is in one cell.
    Both inputs are read twice and should be cheap to read.
    """

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        rank: int,
        candidates_per_tile: int,
    ):
        self._queries = queries
        self._candidates = candidates
        self._rank = rank
        spark = queries.sparkSession
        cell_stats = _collect_cell_stats(queries, candidates)
        load_per_task = sum(load for _, load, _ in cell_stats) / get_task_count(spark)
        load_per_tile = min(TILE_QUERIES, max(load_per_task, TILE_QUERIES / 16))
        grids, n_tiles = [], 0
        for cell, load, n_candidates in cell_stats:
            n_rows, n_columns = ceil(load / load_per_tile), max(
                1, ceil(n_candidates / candidates_per_tile)
            )
            grids.append((cell, n_tiles, n_rows, n_columns))
            n_tiles += n_rows * n_columns
        self.splits_candidates = any(n_columns > 1 for *_, n_columns in grids)
        self._grids = create_local_dataframe(
            spark, grids, "cell int, _first int, _rows int, _columns int"
        )

    def score(
        self, scorer: Scorer, schema: StructType, query_key: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Run ``scorer`` on every tile. A query is scored once per grid column in each of its cells."""
        rank = self._rank
        empty_table = to_arrow_schema(schema).empty_table()

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return (
                pa.concat_tables(scorer(queries, Block.of(candidates, rank)))
                if len(queries)
                else empty_table
            )

        queries = self._deal(self._queries, query_key, "_row", "_column")
        candidates = self._deal(
            self._candidates.select("id", "features", "cell"), ["id"], "_column", "_row"
        )
        return apply_to_cogroups(queries, candidates, "tile", score_tile, schema)

    def _deal(
        self, df: DataFrame, key: Sequence[str], hash_axis: str, replication_axis: str
    ) -> DataFrame:
        tile_id = F.col("_first") + F.col("_row") * F.col("_columns") + F.col("_column")
        return (
            df.join(F.broadcast(self._grids), "cell")
            .withColumn(hash_axis, F.pmod(F.hash(*key), f"{hash_axis}s"))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)),
            )
            .select(tile_id.alias("tile"), *df.columns)
            .repartitionById(get_task_count(df.sparkSession), "tile")
        )


def _collect_cell_stats(queries: DataFrame, candidates: DataFrame) -> list[Row]:
    """Return the query load and candidate count of each cell that has queries, sorted by descending load."""
    array_cols = [
        field.name for field in queries.schema if isinstance(field.dataType, ArrayType)
    ]
    load = sum(
        (
            F.coalesce(F.array_size(name), F.lit(0)) / ENTRIES_PER_QUERY
            for name in array_cols
        ),
        F.lit(1.0),
    )
    row_loads = queries.select("cell", load.alias("load")).union(
        candidates.select("cell", F.lit(0.0))
    )
    cell_stats = row_loads.groupBy("cell").agg(
        F.sum("load").alias("total"), F.count_if(F.col("load") == 0)
    )
    return sorted(
        cell_stats.where("total > 0").collect(), key=lambda row: (-row.total, row.cell)
    )
