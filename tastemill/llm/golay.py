"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. Decoding a word and its 23
single-bit neighbours yields either one or six distinct codewords. Two words within Hamming distance 2 have
a neighbour in common and therefore share a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def generate_flip_masks(n_bits: int, max_flips: int) -> np.ndarray:
    """Return every mask of width ``n_bits`` with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(n_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], dtype=np.uint64
    )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift)) * (GENERATOR << shift)
    return words


class GolayCode:
    """Syndrome decoder backed by two lookup tables with one row for each of the 2048 syndromes."""

    def __init__(self):
        errors = generate_flip_masks(WORD_BITS, 3)
        self._errors = errors[np.argsort(compute_syndromes(errors))]
        neighbours = self._errors[:, None] ^ generate_flip_masks(WORD_BITS, 1)
        masks = np.sort(self.decode(neighbours) ^ self._errors[:, None])
        is_new = np.diff(masks, prepend=~masks[:, :1]) != 0
        self._n_nearby = is_new.sum(axis=1)
        self._steps = np.take_along_axis(
            masks, np.argsort(~is_new, kind="stable")[:, :MAX_NEARBY_CODEWORDS], axis=1
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the codeword nearest to each word."""
        return words ^ self._errors[compute_syndromes(words)]

    def nearby_indices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of input positions and the 12-bit indices of their nearby codewords."""
        syndromes = compute_syndromes(words)
        positions, mask_indices = np.nonzero(
            np.arange(MAX_NEARBY_CODEWORDS) < self._n_nearby[syndromes, None]
        )
        return (
            positions,
            (words[positions] ^ self._steps[syndromes[positions], mask_indices])
            >> CHECK_BITS,
        )
