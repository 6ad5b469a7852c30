"""Executor-side text utilities: size-limited batching, and word splitting and hashing with NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per vectorized step: large enough to amortize Python overhead, small enough for cache locality.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices holding about ``target_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        )
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into smaller batches holding about ``target_bytes`` of text each."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], target_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, and both memory pools would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets, which must cover all rows. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, in order of start position."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes ^= hashes >> 29
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_ngrams]
    return hashes


class Words:
    """A batch of UTF-8 texts split into words on ASCII whitespace.

    The texts are concatenated in ``bytes`` at offsets ``text_starts``, with a space on either side of each.
    Word ``w`` is ``bytes[starts[w]:ends[w]]``, and text ``t`` spans the word indices ``[first[t], first[t + 1])``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.bytes = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), dtype=np.uint8)
        self.text_starts = 1 + sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self.in_word = (self.bytes != 32) & (self.bytes - np.uint8(9) > 4)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.bytes[self.in_word]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._chunk_hashes(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        extra_hashes = self._chunk_hashes(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += sum_segments(
            extra_hashes, sizes_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes

    def _chunk_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes at each start offset, combined with the number of bytes remaining in the word."""
        strided_view = np.ndarray(
            len(self.bytes) - 7, dtype="<u8", buffer=self.bytes, strides=(1,)
        )
        chunks = strided_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
