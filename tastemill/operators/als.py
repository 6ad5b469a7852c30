"""Fits factor models to play counts using implicit-feedback alternating least squares (ALS).

The same solver is used at every data size. A user's initial vector depends only on their id and the
seed, so results are reproducible, up to rounding, regardless of cluster or partitioning.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from math import ceil
from threading import RLock
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill import defaults
from tastemill.functions.vectors import random_vector, squared_norm, zero_vector
from tastemill.operators.dictionaries import fit_dictionaries
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.joins import (
    REPEATED_BROADCAST_FACTOR,
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    lookup_join,
    force_shuffle_join,
)
from tastemill.operators.least_squares import Histories, block_count, aggregate_evidence
from tastemill.runtime import Result, ScratchStorage, materialize, run_concurrently
from tastemill.sides import PAIR, SIDES, TRACK, USER, Side

# Maximum number of fits to run concurrently when a single fit would leave cores idle.
MAX_CONCURRENT_FITS = 6

# Up to this rank, a track's O(rank^2) partial sums are cheaper to shuffle than its users' vectors.
MAX_SUMMED_RANK = 16


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. A row's confidence is ``1 + alpha * |count|``, or ``1 + alpha * ln(1 + |count|)``
    if ``scaling`` is 'log'. ``reg`` is multiplied by each id's number of positive rows.
    """

    rank: int = defaults.RANK
    reg: float = defaults.REG
    iterations: int = defaults.ITERATIONS
    alpha: float = 1.0
    scaling: str = "linear"
    seed: int = defaults.SEED

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError("rank and iterations must be at least 1")
        if not (self.reg >= 0 and self.alpha >= 0):
            raise ValueError("reg and alpha must not be negative")
        if self.scaling not in ("linear", "log"):
            raise ValueError(f"scaling must be 'linear' or 'log', not {self.scaling!r}")

    def rating(self) -> Column:
        """Return the scaled count, preserving its sign."""
        count = F.col("count").cast("double")
        return (
            count
            if self.scaling == "linear"
            else F.signum(count) * F.log1p(F.abs(count))
        )


class Iteration(NamedTuple):
    """User and track factors after solving for all tracks and then all users; ``id`` holds encoded ids."""

    users: DataFrame
    tracks: DataFrame


class AlsTrainer:
    """Encodes the training plays once and reuses them across fits, which may run in parallel threads.

    Use it as a context manager. Models are saved to shared storage and outlive the trainer.
    ``n_fits`` is the job's total number of fits across all trainers, which share one broadcast limit.
    """

    def __init__(self, plays: DataFrame, n_fits: int = 1):
        self.plays = plays
        self.dictionaries = fit_dictionaries(plays)
        self.n_rows = self.dictionaries.size(USER).n_rows
        self._evidence: dict[tuple, DataFrame] = {}
        self._layouts: dict[tuple, Histories] = {}
        self._scratch = ScratchStorage()
        self._lock = RLock()
        self._cores_per_fit: int | None = None
        self._n_fits = n_fits
        self._saved_plays: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for histories in self._layouts.values():
            histories.close()
        self._scratch.close()
        self._layouts, self._evidence, self._saved_plays = {}, {}, None

    def fit(
        self, settings: AlsSettings = AlsSettings(), users: DataFrame | None = None
    ) -> FactorModel:
        """Fit a model with random initialization. Ids without a positive row get the zero vector.

        Training always uses all plays. If ``users`` is given, the model keeps only those users' vectors.
        """
        return self._run(settings, self._random_start(settings), "float", users)

    def fit_from(
        self, user_vectors: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> FactorModel:
        """Warm-start a double-precision fit from users' ``id`` and ``features``; other users start at zero."""
        joined = self.dictionaries.of(USER).join(
            user_vectors.withColumnRenamed("id", "user_id"), "user_id", "left"
        )
        features = F.coalesce(
            F.col("features").cast("array<double>"), zero_vector(settings.rank)
        )
        initial_factors = materialize(
            joined.select(F.col(USER.code).alias("id"), features.alias("features"))
        )
        return self._run(settings, initial_factors, "double")

    def losses(
        self, settings: AlsSettings = AlsSettings(), planned_iterations: int = 0
    ) -> Iterator[float]:
        """Train indefinitely from a random initialization, yielding the loss after each iteration.

        The loss for zero vectors is ``sum(confidence)`` over the positive rows. Each user's solve reports its
        reduction from that baseline, net of its regularization penalty, so no extra pass over the plays is needed.
        Vectors are broadcast only if that is cheap over ``max(planned_iterations, settings.iterations)`` iterations.
        """
        settings = replace(
            settings, iterations=max(settings.iterations, planned_iterations)
        )
        rating = settings.rating()
        baseline_loss = _collect_sum(
            self.plays.filter(rating > 0), 1 + settings.alpha * rating
        )
        penalty = (
            settings.reg * F.col("n_positive") * squared_norm("features", settings.rank)
        )
        for users, tracks in self._iterate(
            settings, self._random_start(settings), "double"
        ):
            loss_deltas = tracks.select(penalty.alias("change")).union(
                users.select(-F.col("gain"))
            )
            yield baseline_loss + _collect_sum(loss_deltas, F.col("change"))

    def coded_pairs(self, settings: AlsSettings = AlsSettings()) -> DataFrame:
        """Return the aggregated evidence for each encoded user-track pair, cached by alpha and scaling."""
        confidence_key = settings.alpha, settings.scaling
        with self._lock:
            if confidence_key not in self._evidence:
                key_cols = [side.code for side in SIDES]
                pairs = aggregate_evidence(
                    self._coded_plays(), key_cols, settings.rating(), settings.alpha
                )
                self._evidence[confidence_key] = self._scratch.save(pairs)
            return self._evidence[confidence_key]

    def side_by_side(
        self, fit_fn: Callable[[AlsSettings], Result], grid: Sequence[AlsSettings]
    ) -> list[Result]:
        """Run ``fit_fn`` concurrently over the grid, reducing concurrency when fits need more task waves."""
        spark = self.plays.sparkSession
        cores = spark.sparkContext.defaultParallelism
        n_waves = ceil(
            block_count(cores, self.n_rows, max(settings.rank for settings in grid))
            / cores
        )
        concurrency = min(max(1, MAX_CONCURRENT_FITS // n_waves), len(grid))
        if (
            self._saved_plays is None
            and len({(settings.alpha, settings.scaling) for settings in grid}) > 1
        ):
            self._saved_plays = self._scratch.save(self._coded_plays())
        original_n_fits = self._n_fits
        self._n_fits = max(
            original_n_fits, sum(settings.rank <= MAX_SUMMED_RANK for settings in grid)
        )
        # Oversubscribe 2x, since a fit keeps its cores busy only about half of the time.
        self._cores_per_fit = min(cores, ceil(2 * cores / concurrency))
        try:
            return run_concurrently(spark, fit_fn, grid, concurrency)
        finally:
            self._cores_per_fit, self._n_fits = None, original_n_fits

    def _coded_plays(self) -> DataFrame:
        if self._saved_plays is not None:
            return self._saved_plays
        # Join the smaller dictionary first, so that a shuffle for the larger one moves codes instead of raw ids.
        sides = sorted(SIDES, key=lambda side: self.dictionaries.size(side).n_bytes)
        return self.dictionaries.encode(
            self.plays.select(*PAIR, "count"), sides=sides, is_repeated=True
        )

    def _run(
        self,
        settings: AlsSettings,
        initial_factors: DataFrame,
        precision: str,
        users: DataFrame | None = None,
    ) -> FactorModel:
        with closing(
            self._iterate(
                settings, initial_factors, precision, first_wanted=settings.iterations
            )
        ) as iterations:
            return self._decode(next(iterations), settings.rank, precision, users)

    def _random_start(self, settings: AlsSettings) -> DataFrame:
        features = random_vector("user_id", settings.rank, settings.seed)
        return self.dictionaries.of(USER).select(
            F.col(USER.code).alias("id"), features.alias("features")
        )

    def _iterate(
        self,
        settings: AlsSettings,
        users: DataFrame,
        precision: str,
        first_wanted: int = 1,
    ) -> Iterator[Iteration]:
        """Yield iterations starting at ``first_wanted``. Each is valid only until the next is requested."""
        vector_bytes = (
            settings.rank * (4 if precision == "float" else 8) + ROW_OVERHEAD_BYTES
        )
        n_bytes = {
            side: self.dictionaries.size(side).n_ids * vector_bytes for side in SIDES
        }
        is_low_rank = settings.rank <= MAX_SUMMED_RANK
        if is_low_rank:
            # Broadcasts pass through the driver, so the limit applies to their total over all iterations and fits.
            n_broadcasts = max(
                REPEATED_BROADCAST_FACTOR, settings.iterations * self._n_fits
            )
            n_bytes = {side: size * n_broadcasts for side, size in n_bytes.items()}
        # If user factors are too large to broadcast every iteration, co-locate them with their histories
        # and shuffle partial sums instead.
        use_partial_sums = is_low_rank and not fits_broadcast(n_bytes[USER])
        layout = self._layout(settings, [USER] if use_partial_sums else SIDES)

        def solve(
            side: Side,
            opposite_factors: DataFrame,
            is_output: bool,
            scratch: ScratchStorage,
        ) -> DataFrame:
            fixed_factors = opposite_factors.selectExpr(
                "id", f"cast(features as array<{precision}>)"
            )
            if use_partial_sums and side == TRACK:
                return scratch.save(
                    layout[USER].solve_others(
                        fixed_factors, settings.rank, settings.reg
                    )
                )
            is_broadcast_only = (
                not is_output
                and fits_broadcast(n_bytes[side])
                and not layout[side.opposite].has_slices
            )
            options = {
                "cores": self._cores_per_fit,
                "is_read_once": is_broadcast_only,
                "scratch": scratch,
            }
            return layout[side].solve(
                fixed_factors,
                settings.rank,
                settings.reg,
                n_bytes[side.opposite],
                **options,
            )

        with closing(ScratchStorage()) as previous_scratch, closing(
            ScratchStorage()
        ) as current_scratch:
            for iteration in itertools.count(1):
                tracks = solve(TRACK, users, iteration >= first_wanted, current_scratch)
                users = solve(USER, tracks, iteration >= first_wanted, current_scratch)
                previous_scratch.close()
                previous_scratch, current_scratch = current_scratch, previous_scratch
                if iteration >= first_wanted:
                    yield Iteration(users, tracks)

    def _layout(
        self, settings: AlsSettings, sides: Sequence[Side]
    ) -> dict[Side, Histories]:
        """Partition each side's histories, reusing layouts with the same confidence and at least this rank."""
        confidence_key = settings.alpha, settings.scaling

        def build_histories(side: Side) -> Histories:
            side_evidence = evidence.withColumnsRenamed(
                {side.code: "id", side.opposite.code: "other"}
            )
            return Histories(side_evidence, settings.rank).filled()

        with self._lock:
            layout = {
                side: histories
                for (side, cached_key, rank), histories in self._layouts.items()
                if cached_key == confidence_key and rank >= settings.rank
            }
            evidence = self.coded_pairs(settings)
            missing = [side for side in sides if side not in layout]
            for side, histories in zip(
                missing,
                run_concurrently(evidence.sparkSession, build_histories, missing),
                strict=True,
            ):
                layout[side] = self._layouts[side, confidence_key, settings.rank] = (
                    histories
                )
            return layout

    def _decode(
        self,
        factors: Iteration,
        rank: int,
        precision: str,
        users: DataFrame | None = None,
    ) -> FactorModel:
        def decode_ids(side: Side, vectors: DataFrame) -> DataFrame:
            ids = self.dictionaries.of(side)
            if side == USER and users is not None:
                ids = lookup_join(ids, users, side.id, "left_semi")
            encoded = vectors.selectExpr(
                f"id as {side.code}", f"cast(features as array<{precision}>)"
            )
            # There are as many ids as vectors, so a broadcast join would load the driver for little benefit.
            return encoded.join(force_shuffle_join(ids), side.code)

        model = FactorModel(
            decode_ids(USER, factors.users), decode_ids(TRACK, factors.tracks), rank
        )
        return FactorModel.from_table(materialize(model.to_table()), rank)


def fit_als(plays: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit one model to rows of ``user_id``, ``track_id`` and ``count``, without deduplicating them."""
    with AlsTrainer(plays) as trainer:
        return trainer.fit(settings)


def _collect_sum(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0
