"""Bootstrap confidence intervals for the means of groups of any size."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.functions.batches import matrix_to_lists
from tastemill.operators.joins import lookup_join
from tastemill.runtime import repartition_evenly, materialize

BUCKET_ROWS = 50_000
MIN_BUCKETS = 4


def bootstrap_means(
    df: DataFrame,
    group_col: str,
    unit_col: str,
    value_col: str,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and confidence interval bounds ``low`` and ``high``.

    Each resample draws exactly n of a group's n units with replacement, in two stages: a multinomial
    draw allocates a sample size to each hash bucket of units, then each bucket is sampled separately.
    No task holds more than a bucket, and the sampling is exact for both small and large groups. The
    result depends only on the input rows and the seed.
    """
    values = materialize(df.select(group_col, unit_col, value_col))
    n_buckets = max(MIN_BUCKETS, ceil(values.count() / BUCKET_ROWS))
    bucket = F.xxhash64(group_col, F.pmod(F.xxhash64(unit_col), n_buckets))
    values = values.withColumn("bucket", bucket)

    def create_rng(*keys: int) -> np.random.Generator:
        return np.random.default_rng([key % 2**64 for key in (seed, *keys)])

    def allocate_sample_sizes(bucket_sizes: pa.Table) -> pa.Table:
        bucket_sizes = bucket_sizes.sort_by("bucket")
        counts = np.asarray(bucket_sizes["count"])
        rng = create_rng(bucket_sizes["bucket"][0].as_py(), 1)
        quotas = rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples)
        return bucket_sizes.select([group_col, "bucket"]).append_column(
            "quotas", matrix_to_lists(quotas.T)
        )

    @F.arrow_udf("array<double>")
    def compute_resample_sums(
        buckets: pa.Array, pools: pa.Array, quotas: pa.Array
    ) -> pa.Array:
        sums = []
        for bucket_id, pool, sample_sizes in zip(
            buckets.to_pylist(), pools, quotas, strict=True
        ):
            rng, population = create_rng(bucket_id, 2), np.asarray(pool.values)
            sums.append(
                [
                    population[rng.integers(len(population), size=size)].sum()
                    for size in sample_sizes.as_py()
                ]
            )
        return matrix_to_lists(np.array(sums))

    bucket_sizes = values.groupBy(group_col, "bucket").count()
    schema = bucket_sizes.select(
        group_col, "bucket", F.lit(None).cast("array<long>").alias("quotas")
    ).schema
    quotas = bucket_sizes.groupBy(group_col).applyInArrow(allocate_sample_sizes, schema)
    pools = values.groupBy(group_col, "bucket").agg(
        F.sort_array(F.collect_list(value_col)).alias("pool")
    )
    resample_totals = (
        repartition_evenly(
            lookup_join(quotas, pools, [group_col, "bucket"], "left"), "bucket"
        )
        .select(
            group_col,
            F.posexplode(compute_resample_sums("bucket", "pool", "quotas")).alias(
                "resample", "sum"
            ),
        )
        .groupBy(group_col, "resample")
        .agg(_exact_sum("sum").alias("total"))
    )
    tail_prob = (1 - confidence) / 2
    bounds = resample_totals.groupBy(group_col).agg(
        F.percentile("total", [tail_prob, 1 - tail_prob]).alias("ends")
    )
    observed = values.groupBy(group_col).agg(
        F.count("*").alias("n"), _exact_sum(value_col).alias("total")
    )
    total_cols = {
        "mean": F.col("total"),
        "low": F.col("ends")[0],
        "high": F.col("ends")[1],
    }
    mean_cols = [(total / F.col("n")).alias(name) for name, total in total_cols.items()]
    return observed.join(bounds, group_col).select(group_col, "n", *mean_cols)


def _exact_sum(col_name: str) -> Column:
    """Sum using decimal arithmetic so that rounding does not depend on task completion order."""
    return F.sum(F.col(col_name).cast("decimal(38, 24)")).cast("double")
