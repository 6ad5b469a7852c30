"""Size-limited samples for model training, deterministic across clusters and file layouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversample in the pre-filter so that enough rows remain with very high probability.
SPARE_FACTOR, SPARE_ROWS = 2, 100


def sample_by_hash(df: DataFrame, sample_size: int, key_col: str) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest hashes of ``key_col``.

    Rows are pre-filtered on a hash threshold, so the total shuffled is not much larger than the sample.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2**53
    fraction = (SPARE_FACTOR * sample_size + SPARE_ROWS) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash, *df.columns)
        .limit(sample_size)
    )
