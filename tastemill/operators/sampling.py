"""Deterministic sampling and splitting, and content hashing for change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SAMPLE_FRACTION, SEED


def sample_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a Bernoulli sample of the rows, reproducible for the same seed and file layout."""
    return df.sample(fraction=float(fraction), seed=seed)


def sample_pairs(
    plays: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample a fraction of the user-track pairs by MD5 hash, keeping all rows of each sampled pair.

    Selection depends only on the pair and the seed, so it is stable across clusters and as
    data is added, and a larger fraction returns a superset.
    """
    return plays.filter(_pair_hash_fraction(f"sample{seed}") < fraction)


def split_pairs(
    plays: DataFrame, validation_fraction: float, test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Assign each row a ``split`` by hashing its user-track pair, so that no pair leaks across splits."""
    if (
        min(validation_fraction, test_fraction) < 0
        or validation_fraction + test_fraction > 1
    ):
        raise ValueError("The shares must not be negative or add up to more than 1")
    hashed = _pair_hash_fraction(f"split{seed}")
    split = F.when(hashed < test_fraction, "test").when(
        hashed < test_fraction + validation_fraction, "validation"
    )
    return plays.select(split.otherwise("train").alias("split"), "*")


def assign_pair_fold(n_folds: int, seed: int = SEED) -> Column:
    """Return each row's zero-based cross-validation fold, derived from the hash of its user-track pair."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return _pair_hash(f"fold{seed}") % n_folds


def sample_exactly(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` of ``n_rows`` rows with distinct keys, uniformly and without replacement.

    Selects the rows with the lowest key hashes. Rows far above the expected cutoff are filtered
    out before the shuffle, so only a small multiple of ``sample_size`` rows is sorted.
    """
    hashed = F.xxhash64(F.lit(seed), key_col) / 2.0**64 + 0.5
    candidates = df.filter(hashed <= (2 * sample_size + 100) / max(n_rows, 1))
    return candidates.orderBy(hashed, key_col).limit(sample_size)


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of a table's rows, independent of their order and partitioning."""
    return df.agg(content_hash(*df.columns)).first()[0]


def content_hash(*columns: str) -> Column:
    """Return an aggregate expression that concatenates the row count and the sum of the row hashes."""
    return F.concat_ws(
        "_", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38)"))
    )


def _pair_hash_fraction(salt: str) -> Column:
    """Return the salted hash of the user-track pair, scaled to [0, 1)."""
    return _pair_hash(salt) / 2**32


def _pair_hash(salt: str) -> Column:
    """Return the first eight hex digits of the user-track pair's salted MD5 digest as a long."""
    digest = F.md5(F.concat(F.lit(f"{salt}|"), "user_id", F.lit("|"), "track_id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
