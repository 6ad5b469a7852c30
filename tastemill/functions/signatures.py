"""Fixed-size set signatures: small Bloom filters computed with built-in aggregate functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_WORDS = 8


def hash_to_bit(value_col: str) -> Column:
    """Hash a value to its bit index in the signature."""
    return F.pmod(F.hash(value_col), 64 * SIGNATURE_WORDS)


def build_signature(bit_col: str) -> Column:
    """Aggregate a column of bit indices into an array of ``SIGNATURE_WORDS`` longs with those bits set."""
    word_exprs = (
        f"bit_or(if(`{bit_col}` div 64 = {word}, shiftleft(1L, `{bit_col}` % 64), 0L))"
        for word in range(SIGNATURE_WORDS)
    )
    return F.array(*map(F.expr, word_exprs))


def may_contain(signature_col: str, value_col: str) -> Column:
    """Test set membership with no false negatives. A large set saturates the filter, so every value matches."""
    bit = hash_to_bit(value_col)
    return F.getbit(F.col(signature_col)[F.shiftright(bit, 6)], bit % 64) == 1
