"""Vector arithmetic as column expressions.

Sums are unrolled over the known rank, which keeps them inside whole-stage code generation.
Components are summed in index order, in double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two array columns, or null if either is null, too short or contains a null."""
    terms = (
        f"double(get(`{left_col}`, {dim})) * get(`{right_col}`, {dim})"
        for dim in range(rank)
    )
    return F.expr(" + ".join(["0D", *terms]))


def squared_norm(vector_col: str, rank: int) -> Column:
    """Return the squared L2 norm."""
    return dot(vector_col, vector_col, rank)


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check that the vector consists of exactly ``rank`` finite values."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return (F.size(vector_col) == rank) & (
        squared_norm(vector_col, rank) < float("inf")
    )


def divide_vector(vector_col: str, divisor_col: str, rank: int) -> Column:
    """Divide a vector element-wise by a numeric column."""
    return F.array(
        *(
            F.expr(f"get(`{vector_col}`, {dim}) / `{divisor_col}`")
            for dim in range(rank)
        )
    )


def zero_vector(rank: int) -> Column:
    """Return a zero vector, the default for cold-start ids."""
    return F.array_repeat(F.lit(0.0), rank)


def random_vector(key_col: str, rank: int, seed: int) -> Column:
    """Return a pseudorandom vector of approximately unit norm, deterministic for a given key and seed."""
    scale = (3 / rank) ** 0.5 / 2**63
    return F.transform(
        F.sequence(F.lit(1), F.lit(rank)),
        lambda dim: F.xxhash64(F.lit(seed), key_col, dim) * scale,
    )
