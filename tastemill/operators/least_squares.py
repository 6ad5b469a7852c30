"""Implicit-feedback ALS half-step: solve for one side's vectors while holding the other side's fixed.

Full fits, warm starts, fold-in and online updates are all built on this step. Spark ML supports only
full fits, its initialisation depends on the block count, and it keeps all rows of an id in one task.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property, partial, reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tastemill.functions.batches import (
    matrix_to_lists,
    release_memory,
    slice_by_size,
    to_matrix,
)
from tastemill.functions.normal_equations import (
    HISTORY_METADATA_COLUMNS,
    NormalEquations,
    compute_gram,
    sum_histories,
)
from tastemill.functions.shares import (
    chunk_partial_sums,
    compute_partial_sums,
    total_shares,
)
from tastemill.operators.joins import (
    apply_to_cogroups,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    force_shuffle_join,
)
from tastemill.runtime import ScratchStorage, materialize

# Histories with more pairs than this are split into slices that are summed in separate tasks.
SLICE_PAIRS = 50_000

# Memory budget per task, assuming the worst case where every pair in a block references a different vector.
BLOCK_BYTES = 256 << 20
PAIR_BYTES = 128

# Approximate chunk size in pairs. Bounds memory, as packing and solving hold several copies in Python.
PACK_PAIRS = 250_000

# Limits the shuffled vectors on disk at any time to this many full blocks per core.
WAVE_BLOCKS = 2

# Below this fraction of a full block, task startup overhead exceeds the solve time.
MIN_BLOCK_FRACTION = 0.08

FEATURES = StructField("features", ArrayType(DoubleType()))
GAIN = StructField("gain", DoubleType())

BlockFunction = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


def row_evidence(rating: Column, alpha: float = 1.0) -> dict[str, Column]:
    """Return column expressions for one row's contribution to the normal equations.

    A row has confidence ``1 + alpha * |rating|``, and preference 1 if the rating is positive, else 0.
    """
    extra_confidence = alpha * F.abs(rating.cast("double"))
    return {
        "weight": extra_confidence,
        "target": F.when(rating > 0, 1 + extra_confidence).otherwise(0.0),
        "n_positive": F.when(rating > 0, 1).otherwise(0).cast("long"),
        "n_rows": F.lit(1).cast("long"),
    }


def aggregate_evidence(
    plays: DataFrame, pair_cols: list[str], rating: Column, alpha: float = 1.0
) -> DataFrame:
    """Sum :func:`row_evidence` per pair, which leaves the normal equations unchanged."""
    return plays.groupBy(pair_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in row_evidence(rating, alpha).items())
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Return the sum of ``outer(y, y)`` over all ``features``, which accounts for every unobserved pair."""

    def sum_partition(batches):
        total = sum(
            (compute_gram(batch["features"], rank) for batch in batches),
            np.zeros((rank, rank)),
        )
        yield pa.record_batch(
            {"row": np.arange(rank), "features": matrix_to_lists(total)}
        )

    partial_sums = vectors.select("features").mapInArrow(
        sum_partition, "row long, features array<double>"
    )
    cells = partial_sums.select(
        "row", F.posexplode("features").alias("column", "value")
    )
    totals = cells.groupBy("row", "column").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((rank, rank))
    gram[np.asarray(totals["row"]), np.asarray(totals["column"])] = totals["value"]
    return gram


def block_count(cores: int, n_pairs: int, rank: int) -> int:
    """Return the task count for ``n_pairs``: a multiple of ``cores``, or fewer if task overhead would dominate."""
    full_blocks = n_pairs * (8 * rank + PAIR_BYTES) / BLOCK_BYTES
    return max(
        1,
        min(cores * ceil(full_blocks / cores), ceil(full_blocks / MIN_BLOCK_FRACTION)),
    )


class Histories:
    """One side's evidence, keyed by ``id`` and ``other``, partitioned once and cached for repeated solves.

    Ids are hash-partitioned into blocks of bounded size, and long histories are sliced across several
    blocks. The pairs are not shuffled again; each solve sends the referenced vectors to the blocks, by
    broadcast if they are small and by shuffle otherwise. Neither that choice nor the partitioning
    affects the result. Blocks are sized for vectors of up to ``rank`` dimensions.
    """

    def __init__(self, evidence: DataFrame, rank: int):
        lengths = evidence.groupBy("id").count()
        n_pairs, max_length = lengths.agg(F.sum("count"), F.max("count")).first()
        self.has_slices = (max_length or 0) > SLICE_PAIRS
        self._evidence = evidence
        self._scratch = ScratchStorage()
        if self.has_slices:
            self._long_ones = broadcast_if_small(
                self._scratch.save(lengths.filter(F.col("count") > SLICE_PAIRS))
            )

        self._n_pairs = n_pairs or 0
        self._cores = evidence.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = block_count(self._cores, self._n_pairs, rank)
        block = self._block_of(F.pmod(F.xxhash64("other"), "n_slices"))
        block_pairs = self._with_slice_count(evidence).withColumns(
            {"block": block, "is_slice": F.col("n_slices") > 1}
        )
        n_partitions = max(self._n_blocks, ceil(self._n_pairs / PACK_PAIRS))
        packed = self._scratch.save(
            _group_into_histories(
                block_pairs.repartition(n_partitions, F.xxhash64("block", "id"))
            )
        )
        self._histories = self._by_block(packed).sortWithinPartitions("block").persist()
        self._labels = [
            packed.schema[name] for name in (*HISTORY_METADATA_COLUMNS, "is_slice")
        ]

    def filled(self) -> Self:
        """Populate the cache eagerly instead of during the first solve."""
        self._histories.count()
        return self

    def solve(
        self,
        fixed_factors: DataFrame,
        rank: int,
        reg: float,
        n_bytes: int,
        gram: np.ndarray | None = None,
        cores: int | None = None,
        is_read_once: bool = False,
        scratch: ScratchStorage | None = None,
    ) -> DataFrame:
        """Return every id's ``n_positive``, ``n_rows``, ``features`` and ``gain``, saved to shared storage.

        ``fixed_factors`` has ``id`` and ``features``, is ``n_bytes`` in size, and must cover every ``other``
        in the evidence. If it is only a subset of its side, pass the full side's Gram matrix as ``gram``.
        ``cores`` is the number of cores allocated to this solve. With ``is_read_once``, saving may be skipped.
        With ``scratch``, the result and intermediate data are only available until it is closed.
        """
        save = scratch.save if scratch else materialize
        # When all vectors are broadcast, each task computes the Gram matrix locally, which saves a job.
        if gram is None and (self.has_slices or not fits_broadcast(n_bytes)):
            gram = gram_matrix(fixed_factors, rank)

        def solve_block(histories: pa.Table, vectors: pa.Table) -> Iterator[pa.Table]:
            equations = NormalEquations(
                compute_gram(vectors["features"], rank) if gram is None else gram, reg
            )
            return equations.solve_histories(histories, vectors)

        schema = StructType([*self._labels, FEATURES, GAIN])
        solved = self._visit(
            solve_block,
            fixed_factors,
            rank,
            n_bytes,
            schema,
            scratch or ScratchStorage(),
            cores,
        )
        if not self.has_slices:
            return (
                solved.drop("is_slice")
                if is_read_once
                else save(solved.drop("is_slice"))
            )
        solved = save(solved)
        solved_from_slices = save(
            solve_sums(merge_partial_sums(solved.filter("is_slice")), gram, reg)
        )
        return (
            solved.filter("not is_slice")
            .drop("is_slice")
            .unionByName(solved_from_slices)
        )

    def sums(self, fixed_factors: DataFrame, rank: int, n_bytes: int) -> DataFrame:
        """Like :meth:`solve`, but return each id's sums: row-major ``sum(weight * outer(y, y))``, then ``sum(target * y)``."""
        schema = StructType([*self._labels, FEATURES])
        summed = materialize(
            self._visit(
                partial(sum_histories, rank=rank),
                fixed_factors,
                rank,
                n_bytes,
                schema,
                ScratchStorage(),
            )
        )
        unsliced = summed.filter("not is_slice").drop("is_slice")
        return (
            unsliced.unionByName(
                materialize(merge_partial_sums(summed.filter("is_slice")))
            )
            if self.has_slices
            else unsliced
        )

    def map_whole(
        self,
        func: BlockFunction,
        fixed_factors: DataFrame,
        rank: int,
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to the unsliced histories and materialize the result.

        Each call receives all ``fixed_factors``, which must be small enough to broadcast.
        """

        def process_unsliced(
            histories: pa.Table, vectors: pa.Table
        ) -> Iterator[pa.Table]:
            return func(histories.filter(pc.invert(histories["is_slice"])), vectors)

        with closing(ScratchStorage()) as scratch:
            return materialize(
                self._visit(process_unsliced, fixed_factors, rank, 0, schema, scratch)
            )

    def sliced_evidence(self) -> DataFrame:
        """Return the evidence for the sliced histories that :meth:`map_whole` skips. Requires ``has_slices``."""
        return materialize(
            lookup_join(self._evidence, self._long_ones, "id", "left_semi")
        )

    def sums_of_others(self, vectors: DataFrame, rank: int) -> DataFrame:
        """Return the :meth:`sums` of every ``other``, given the ``vectors`` of all ids. Save them before closing.

        Each vector is shuffled only to its own history's block, rather than to every block that references it.
        """
        return self._total_for_others(
            partial(total_shares, rank=rank), vectors, rank, [FEATURES]
        )

    def solve_others(self, vectors: DataFrame, rank: int, reg: float) -> DataFrame:
        """Like :meth:`sums_of_others`, but also solve for the ``features`` and ``gain`` of every ``other``."""
        equations = NormalEquations(gram_matrix(vectors, rank), reg)

        def merge_and_solve(partial_sums: pa.Table, metadata: pa.Table) -> pa.Table:
            return equations.solve_sums(total_shares(partial_sums, metadata, rank))

        return self._total_for_others(merge_and_solve, vectors, rank, [FEATURES, GAIN])

    def close(self) -> None:
        """Unpersist the cached DataFrames and release scratch storage."""
        if "_needs" in vars(self):
            self._needs.unpersist()
        self._histories.unpersist()
        self._scratch.close()

    def _total_for_others(
        self,
        merge: Callable[[pa.Table, pa.Table], pa.Table],
        vectors: DataFrame,
        rank: int,
        extra_fields: list[StructField],
    ) -> DataFrame:
        """Call ``merge`` for each chunk of ``other`` ids with their partial sums from all blocks and their metadata."""
        slices = self._with_slice_count(vectors.select("id", "features"))
        slices = slices.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
        )
        colocated = self._by_block(
            slices.select(
                "id", "features", self._block_of(F.col("slice")).alias("block")
            )
        )
        other_ids = self._others
        sums_schema = (
            other_ids.select("id")
            .schema.add("sums", FEATURES.dataType)
            .add("pairs", FEATURES.dataType)
        )
        partial_sums = apply_to_cogroups(
            self._histories,
            colocated,
            "block",
            lambda histories, factors: compute_partial_sums(histories, factors, rank),
            sums_schema,
        )
        cogroup_inputs = (
            self._by_block(df.withColumn("block", self._block_of(F.lit(0))))
            for df in (partial_sums, other_ids)
        )
        schema = StructType([*other_ids.schema, *extra_fields])

        def merge_block(sums: pa.Table, metadata: pa.Table) -> pa.Table:
            return pa.concat_tables(
                merge(*chunk)
                for chunk in chunk_partial_sums(
                    sums, metadata.select(HISTORY_METADATA_COLUMNS), rank
                )
            )

        return apply_to_cogroups(*cogroup_inputs, "block", merge_block, schema)

    def _visit(
        self,
        func: BlockFunction,
        fixed_factors: DataFrame,
        rank: int,
        n_bytes: int,
        schema: StructType,
        scratch: ScratchStorage,
        cores: int | None = None,
    ) -> DataFrame:
        """Call ``func`` with each block's histories and a table containing at least the vectors they reference."""
        vectors = fixed_factors.selectExpr("id as other", "features")
        if not fits_broadcast(n_bytes):
            return self._visit_in_waves(func, vectors, rank, schema, scratch)

        broadcast_vectors = scratch.broadcast(vectors)
        chunk_size = PACK_PAIRS

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for histories in _chunk_histories(batches, chunk_size):
                for table in func(histories, broadcast_vectors.value):
                    yield from table.to_batches()

        n_tasks = block_count(cores or self._cores, self._n_pairs, rank)
        return self._histories.coalesce(n_tasks).mapInArrow(process_block, schema)

    def _visit_in_waves(
        self,
        func: BlockFunction,
        vectors: DataFrame,
        rank: int,
        schema: StructType,
        scratch: ScratchStorage,
    ) -> DataFrame:
        """Shuffle vectors to the blocks in waves, since the replicated vectors can be far larger than the plays."""
        chunk_size = PACK_PAIRS

        def process_block(histories: pa.Table, block_vectors: pa.Table) -> pa.Table:
            results = []
            for chunk in _chunk_histories(histories.to_batches(), chunk_size):
                results += func(chunk, _select_referenced_vectors(chunk, block_vectors))
            return pa.concat_tables(results)

        def process_wave(histories: DataFrame, required_ids: DataFrame) -> DataFrame:
            required_vectors = self._by_block(
                lookup_join(required_ids, force_shuffle_join(vectors), "other")
            )
            return apply_to_cogroups(
                histories, required_vectors, "block", process_block, schema
            )

        n_waves = ceil(
            self._n_needs * 8 * rank / (WAVE_BLOCKS * self._cores * BLOCK_BYTES)
        )
        if n_waves <= 1:
            return process_wave(self._histories, self._needs)
        wave_filters = (F.col("block") % n_waves == wave for wave in range(n_waves))
        waves = [
            scratch.save(
                process_wave(
                    self._histories.filter(in_wave), self._needs.filter(in_wave)
                )
            )
            for in_wave in wave_filters
        ]
        return reduce(DataFrame.union, waves)

    @cached_property
    def _needs(self) -> DataFrame:
        """The distinct vector ids referenced by each block."""
        return (
            self._histories.select("block", F.explode("other").alias("other"))
            .distinct()
            .persist()
        )

    @cached_property
    def _n_needs(self) -> int:
        # Populating both caches now lets Spark reuse their partitioning when planning each solve.
        return self._needs.count()

    @cached_property
    def _others(self) -> DataFrame:
        """The opposite side's ``id``, ``n_positive`` and ``n_rows``."""
        counts = (F.sum(name).alias(name) for name in ("n_positive", "n_rows"))
        return self._scratch.save(
            self._evidence.groupBy("other")
            .agg(*counts)
            .withColumnRenamed("other", "id")
        )

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        if not self.has_slices:
            return df.withColumn("n_slices", F.lit(1))
        n_slices = F.coalesce(F.ceil(F.col("count") / SLICE_PAIRS), F.lit(1))
        return lookup_join(df, self._long_ones, "id", "left").withColumn(
            "n_slices", n_slices
        )

    def _block_of(self, slice_number: Column) -> Column:
        return F.pmod(F.hash("id") + slice_number.cast("long"), self._n_blocks).cast(
            "int"
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")


def merge_partial_sums(sums: DataFrame) -> DataFrame:
    """Add up any number of partial sums element-wise, returning one row per id."""
    count_cols = ["n_positive", "n_rows"]
    cells = (
        sums.select("id", *count_cols, F.posexplode("features").alias("cell", "value"))
        .groupBy("id", "cell")
        .agg(*(F.sum(name).alias(name) for name in [*count_cols, "value"]))
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("cell", "value")))
    return cells.groupBy("id", *count_cols).agg(sorted_cells["value"].alias("features"))


def solve_sums(sums: DataFrame, gram: np.ndarray, reg: float) -> DataFrame:
    """Solve the normal equations for each row of sums, returning its ``features`` and ``gain``."""
    equations = NormalEquations(gram, reg)
    schema = StructType(
        [*(sums.schema[name] for name in HISTORY_METADATA_COLUMNS), FEATURES, GAIN]
    )
    return sums.select(*HISTORY_METADATA_COLUMNS, "features").mapInArrow(
        lambda batches: map(equations.solve_sums, batches), schema
    )


def _chunk_histories(
    batches: Iterator[pa.RecordBatch], n_pairs: int
) -> Iterator[pa.Table]:
    """Split batches of histories into tables that exceed ``n_pairs`` pairs by at most one history."""
    for batch in filter(len, batches):
        for row_slice in slice_by_size(
            np.asarray(batch["other"].value_lengths()), n_pairs
        ):
            yield pa.table(batch[row_slice])
    release_memory()


def _select_referenced_vectors(histories: pa.Table, vectors: pa.Table) -> pa.Table:
    """Filter to the vectors the histories reference, if there are more vectors than pairs."""
    other_ids = pc.list_flatten(histories["other"])
    return (
        vectors
        if len(vectors) <= len(other_ids)
        else vectors.filter(pc.is_in(vectors["other"], other_ids))
    )


def _group_into_histories(pairs: DataFrame) -> DataFrame:
    """Group each partition's pairs into arrays per block and id, which transfer to Python much faster."""
    keys = ["block", "id", "is_slice"]
    sum_cols = ["n_positive", "n_rows"]
    list_cols = ["other", "weight", "target"]
    aggregates = [(name, "sum") for name in sum_cols] + [
        (name, "list") for name in list_cols
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pair_batches := list(batches):
            packed = (
                pa.Table.from_batches(pair_batches)
                .group_by(keys, use_threads=False)
                .aggregate(aggregates)
            )
            yield from packed.rename_columns(
                [*keys, *sum_cols, *list_cols]
            ).to_batches()

    schema = pairs.select(*keys, *sum_cols).schema
    for name in list_cols:
        schema.add(name, ArrayType(pairs.schema[name].dataType))
    return pairs.select(schema.names).mapInArrow(pack_partition, schema)
