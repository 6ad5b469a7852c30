"""Baseline model that predicts a play count as the global mean plus a track bias and a user bias.

A track's bias is its mean deviation from the global mean. A user's bias is the mean of the remaining
residuals. Unseen ids have zero bias, so every pair gets a prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.dictionaries import fit_dictionaries
from tastemill.operators.evaluation import summarise_errors
from tastemill.operators.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from tastemill.runtime import materialize, create_local_dataframe, get_task_count
from tastemill.sides import PAIR, SIDES, TRACK, USER, Side


class BiasSettings(NamedTuple):
    """Which biases to fit, and the damping pseudo-count that shrinks them towards zero."""

    use_tracks: bool = True
    use_users: bool = True
    damping: int = 0


@dataclass(frozen=True)
class BiasModel:
    """The global mean over ``n_rows`` rows, and a bias table of id, ``value`` and ``n_rows`` for each side."""

    mean: float | None
    n_rows: int
    offsets: dict[Side, DataFrame]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's unclipped ``prediction`` and an ``in_train`` flag for users seen in training."""
        joined = pairs
        for side, biases in self.offsets.items():
            bias_lookup = biases.select(
                side.id, F.col("value").alias(f"{side.name}_bias")
            )
            joined = lookup_join(joined, bias_lookup, side.id, "left")
        prediction = _predict(self.mean, F.col("track_bias"), F.col("user_bias"))
        in_train = F.col("user_bias").isNotNull()
        return joined.select(
            *pairs.columns, prediction.alias("prediction"), in_train.alias("in_train")
        )

    def to_table(self) -> DataFrame:
        """Return the whole model as rows of ``kind``, ``id``, ``value`` and ``n_rows``."""
        table = create_local_dataframe(
            self.offsets[USER].sparkSession,
            [("global", "", self.mean, self.n_rows)],
            "kind string, id string, value double, n_rows bigint",
        )
        for side, biases in self.offsets.items():
            table = table.union(
                biases.select(F.lit(side.name), side.id, "value", "n_rows")
            )
        return table

    @classmethod
    def from_table(cls, table: DataFrame) -> "BiasModel":
        """Rebuild a model from the output of :meth:`to_table`."""
        kind = F.col("kind")
        global_row = table.filter(kind == "global").first()
        biases = {
            side: table.filter(kind == side.name).select(
                F.col("id").alias(side.id), "value", "n_rows"
            )
            for side in SIDES
        }
        return cls(global_row.value, global_row.n_rows, biases)


def fit_bias(plays: DataFrame, settings: BiasSettings = BiasSettings()) -> BiasModel:
    """Fit the global mean, then the track biases, then the user biases."""
    mean, n_rows, biases = _fit_grid(plays, [settings])
    tables = {
        side: table.select(
            side.id, F.col(f"{side.name}_biases")[0].alias("value"), "n_rows"
        )
        for side, table in biases.items()
    }
    return BiasModel(mean, n_rows, tables)


def compare_bias_settings(
    train: DataFrame, held_out: DataFrame, grid: Sequence[BiasSettings]
) -> DataFrame:
    """Report the held-out error for every setting in the grid, using a single fit."""
    mean, _, biases = _fit_grid(train, grid)
    for side, table in biases.items():
        held_out = lookup_join(held_out, table.drop("n_rows"), side.id, "left")
    trials = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in settings._asdict().items()),
            _predict(mean, F.col("track_biases")[i], F.col("user_biases")[i]).alias(
                "prediction"
            ),
        )
        for i, settings in enumerate(grid)
    ]
    predictions = held_out.select("user_id", "count", F.inline(F.array(*trials)))
    return summarise_errors(predictions, *BiasSettings._fields)


def trace_alternating_fit(
    train: DataFrame, validation: DataFrame, iterations: int
) -> DataFrame:
    """Alternately refit track and user biases, reporting train and validation RMSE for each iteration.

    Validation rows are included with zero weight, so one pass both fits and evaluates the user
    biases: a user's squared error is derived from their sums of residuals and squared residuals.
    Duplicate rows are collapsed into one row with a count ``n``.
    """
    dictionaries = fit_dictionaries(train)
    mean = train.agg(F.avg("count")).first()[0]
    centred = F.col("count") - F.lit(mean).cast("double")
    combined = train.select(*PAIR, centred.alias("train")).unionByName(
        validation.select(*PAIR, centred.alias("validation")), allowMissingColumns=True
    )
    encoded = dictionaries.encode(
        combined.groupBy(combined.columns).agg(F.count("*").alias("n"))
    )
    # Co-locate each user's rows so an iteration shuffles one sum per user. Range partitioning splits skewed users.
    partitioned = encoded.repartitionByRange(
        get_task_count(train.sparkSession), USER.code, TRACK.code
    ).persist()

    splits = ("train", "validation")
    residual_cols = {split: F.col(split) - _zero_if_null("bias") for split in splits}
    bias = _sum_over_split("train", F.col("train")) / _sum_over_split("train", F.lit(1))
    errors = [
        _squared_error(split, _zero_if_null(bias)).alias(split) for split in splits
    ]

    def compute_residuals(biases: DataFrame, side: Side) -> DataFrame:
        n_bytes = dictionaries.size(side).n_ids * ROW_OVERHEAD_BYTES
        bias_lookup = broadcast_if_small(biases.select(side.code, "bias"), n_bytes)
        return lookup_join(partitioned, bias_lookup, side.code, "left").withColumns(
            residual_cols
        )

    fits = []
    for iteration in range(1, iterations + 1):
        tracks = (
            (compute_residuals(fits[-1], USER) if fits else partitioned)
            .groupBy(TRACK.code)
            .agg(bias.alias("bias"))
        )
        users = (
            compute_residuals(tracks, TRACK)
            .groupBy(USER.code)
            .agg(bias.alias("bias"), *errors)
        )
        fits.append(materialize(users.withColumn("iteration", F.lit(iteration))))
    partitioned.unpersist()

    rmse_cols = [
        F.sqrt(F.try_divide(F.sum(f"{split}.total"), F.sum(f"{split}.n_rows"))).alias(
            f"{split}_rmse"
        )
        for split in splits
    ]
    report = reduce(DataFrame.union, fits).groupBy("iteration").agg(*rmse_cols)
    all_iterations = create_local_dataframe(
        train.sparkSession, [(i + 1,) for i in range(iterations)], "iteration int"
    )
    return all_iterations.join(report, "iteration", "left")


def _squared_error(residual_col: str, bias: Column) -> Column:
    """Aggregate a group's residuals into a row count and their ``total`` squared deviation from ``bias``."""
    value = F.col(residual_col)
    n_rows = _sum_over_split(residual_col, F.lit(1))
    total = _sum_over_split(residual_col, value * value) - bias * (
        2 * _sum_over_split(residual_col, value) - bias * n_rows
    )
    return F.struct(F.abs(total).alias("total"), n_rows.alias("n_rows"))


def _sum_over_split(split: str, value: Column) -> Column:
    """Sum a value over the rows of a split, weighted by their duplicate count ``n``."""
    return F.sum(F.when(F.col(split).isNotNull(), F.col("n") * value))


def _fit_grid(
    plays: DataFrame, grid: Sequence[BiasSettings]
) -> tuple[float | None, int, dict]:
    """Fit all settings in two passes; each id gets an array with one bias per setting."""
    track_totals = materialize(
        plays.groupBy("track_id").agg(
            F.sum(F.col("count").cast("double")).alias("total"),
            F.count("*").alias("n_rows"),
        )
    )
    row_bytes = F.octet_length("track_id") + ROW_OVERHEAD_BYTES + 8 * len(grid)
    mean, n_rows, n_bytes = track_totals.agg(
        F.sum("total") / F.sum("n_rows"), F.sum("n_rows"), F.sum(row_bytes)
    ).first()
    mean_col = F.lit(mean).cast("double")

    residual_sum = F.col("total") - F.col("n_rows") * mean_col
    track_biases = [
        (
            residual_sum / (F.col("n_rows") + settings.damping)
            if settings.use_tracks
            else F.lit(0.0)
        )
        for settings in grid
    ]
    tracks = track_totals.select(
        "track_id", F.array(*track_biases).alias("track_biases"), "n_rows"
    )

    weighted_plays = plays.select(
        *PAIR, F.col("count").cast("double").alias("total"), F.lit(1).alias("n")
    )
    if not fits_broadcast(n_bytes or 0):
        # Pre-aggregate before the shuffle join, because AQE detects skew from duplicate pairs too late.
        weighted_plays = weighted_plays.groupBy(PAIR).agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
    user_biases = [
        (
            F.sum(F.col("total") - F.col("n") * (mean_col + F.col("track_biases")[i]))
            / (F.sum("n") + settings.damping)
            if settings.use_users
            else F.lit(0.0)
        )
        for i, settings in enumerate(grid)
    ]
    users = (
        lookup_join(
            weighted_plays,
            broadcast_if_small(tracks.drop("n_rows"), n_bytes),
            "track_id",
        )
        .groupBy("user_id")
        .agg(F.array(*user_biases).alias("user_biases"), F.sum("n").alias("n_rows"))
    )
    return mean, n_rows or 0, {TRACK: tracks, USER: users}


def _predict(mean: float | None, track_bias: Column, user_bias: Column) -> Column:
    return (
        F.lit(mean).cast("double")
        + _zero_if_null(track_bias)
        + _zero_if_null(user_bias)
    )


def _zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0.0))
