"""Tokenizes text inside Spark tasks using the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastemill.llm.texts import (
    Words,
    sizes_to_offsets,
    slice_bounds,
    slice_batches,
    sum_segments,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ID_LISTS = pa.list_(pa.uint32())

# Per-worker memory limits: text per batch slice, text per tokenizer call, and the word cache.
ENCODED_BYTES = 4 << 20
CALL_BYTES = 2 << 10
REMEMBERED_BYTES = 64 << 20

# Words separated by every kind of ASCII whitespace, to check whether they are tokenized independently.
PROBE_TEXT = b" The cat's  mat, 12 34\tof the\nNew York\r\n\n. - \x0b\x0c end "

# Words that most likely pre-tokenize to a single piece, or to one piece plus trailing punctuation. The
# patterns match bytes and treat two-byte Latin, Greek and Cyrillic characters as letters.
LETTERS = r"(?:[\xc3-\xd4].)*[A-Za-z](?:[A-Za-z]|[\xc3-\xd4].)*"
BARE_WORD = f"^{LETTERS}$"
PUNCTUATED_WORD = f"^{LETTERS}[[:punct:]]+$"
WORDS_PER_CALL = 64


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Broadcasts a tokenizer so that executors do not need a copy of its file.

    Each document is encoded in full, without special tokens, and terminated with ``end_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        tokenizer = Tokenizer.from_file(path or default_tokenizer())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        text_ids, word_ids = (
            _encode(tokenizer, pa.array(texts)).flatten()
            for texts in ([PROBE_TEXT], PROBE_TEXT.split())
        )
        self.drops_white_space = text_ids.equals(word_ids)
        self._on_worker = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the binary ``text`` column of a task's batches.

        Yields each batch slice with its flattened token ids and the offsets at which each row's ids begin.
        """
        # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        worker_state = self._on_worker.value
        if "memory" not in worker_state:
            worker_state["memory"] = _CachedWordEncoder(worker_state["tokenizer"])
        for batch in slice_batches(batches, ENCODED_BYTES):
            if self.drops_white_space:
                ids, lengths = worker_state["memory"].encode(
                    Words(batch["text"].to_pylist())
                )
            else:
                id_lists = _encode(worker_state["tokenizer"], batch["text"])
                ids = id_lists.flatten().to_numpy()
                lengths = id_lists.value_lengths().to_numpy()
            yield batch, np.insert(
                ids, sizes_to_offsets(lengths)[1:], self.end_id
            ), sizes_to_offsets(lengths + 1)
            # Arrow's memory pool would otherwise retain about 100 MB of freed memory.
            pa.default_memory_pool().release_unused()


class _CachedWordEncoder:
    """Caches token ids per distinct word. Matches full-text encoding if the tokenizer drops whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.chunked_array([], pa.large_binary())
        self.ids = pa.chunked_array([], ID_LISTS)
        self.closing_ids = {}
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            endings = {
                BARE_WORD: suffix,
                PUNCTUATED_WORD: tuple(mark + suffix for mark in string.punctuation),
            }
            tokens = [
                tokenizer.id_to_token(i) or ""
                for i in range(1 + max(tokenizer.get_vocab().values()))
            ]
            for pattern, ending in endings.items():
                self.closing_ids[pattern] = np.array(
                    [token.endswith(ending) for token in tokens]
                )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the token count of each text."""
        dict_array = pc.dictionary_encode(words.to_arrow())
        cache_matches = pc.index_in(self.words, dict_array.dictionary)
        hit_indices = cache_matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_words = dict_array.dictionary.take(miss_indices)
        new_ids = self._encode_new(new_words)
        ids = pa.concat_arrays(
            [*self.ids.filter(cache_matches.is_valid()).chunks, new_ids]
        )
        if len(miss_indices) and self.words.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
            self.words, self.ids = _append_chunk(self.words, new_words), _append_chunk(
                self.ids, new_ids
            )
        id_lists = ids.take(
            np.argsort(np.append(hit_indices, miss_indices))[
                dict_array.indices.to_numpy()
            ]
        )
        return id_lists.flatten().to_numpy(), sum_segments(
            id_lists.value_lengths().to_numpy(), words.first
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, concatenating them where possible to halve the encoding time.

        A word matching either pattern has at least one end-of-word token. If there are exactly as many of
        these tokens as words, each ends one word and the ids can be split on them.
        """
        chunks, batched_indices = [], [np.arange(0)]
        for pattern, is_word_end in self.closing_ids.items():
            matched_indices = np.flatnonzero(pc.match_substring_regex(words, pattern))
            matched_words = words.take(matched_indices).to_numpy(zero_copy_only=False)
            for start in range(0, len(matched_indices), WORDS_PER_CALL):
                batch_slice = slice(start, start + WORDS_PER_CALL)
                [ids] = _encode_batch(
                    self.tokenizer, [b" ".join(matched_words[batch_slice])]
                )
                end_offsets = np.flatnonzero(is_word_end[ids]) + 1
                if len(end_offsets) == len(matched_indices[batch_slice]):
                    chunks.append(
                        pa.ListArray.from_arrays(
                            np.append(0, end_offsets), pa.array(ids, pa.uint32())
                        )
                    )
                    batched_indices.append(matched_indices[batch_slice])
        batched_indices = np.concatenate(batched_indices)
        remaining_indices = np.delete(np.arange(len(words)), batched_indices)
        encoded = pa.concat_arrays(
            [*chunks, _encode(self.tokenizer, words.take(remaining_indices))]
        )
        return encoded.take(np.argsort(np.append(batched_indices, remaining_indices)))


def _append_chunk(array: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    """Append a chunk, copying existing data only to merge small chunks and limit fragmentation."""
    chunks = [*array.chunks, new_chunk]
    if len(chunks) > 1 and len(chunks[-2]) < 1 << 16:
        chunks[-2:] = [pa.concat_arrays(chunks[-2:])]
    return pa.chunked_array(chunks)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each binary text."""
    batches = (
        texts[row_slice].to_numpy(zero_copy_only=False)
        for row_slice in slice_bounds(texts, CALL_BYTES)
    )
    chunks = [pa.array(_encode_batch(tokenizer, batch), ID_LISTS) for batch in batches]
    return pa.concat_arrays([pa.array([], ID_LISTS), *chunks])


def _encode_batch(tokenizer: Tokenizer, texts: Iterable[bytes]) -> list[list[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    decoded = [text.decode(errors="replace") for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
