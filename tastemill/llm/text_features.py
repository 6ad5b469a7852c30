"""Language-agnostic, document-level text features for the quality model."""

import string
from collections.abc import Sequence

import numpy as np

from tastemill.llm.texts import Words, mix64, hash_ngrams, sum_segments

# UTF-8 byte classes, each measured as a fraction of all characters. Multi-byte characters count by their lead byte.
BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": b"#*$%&|<>{}[]=_~^\\/@+",
    "stop_and_comma_share": b".,;:",
    "exclamation_share": b"!?",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
CONTINUATION_BYTES = slice(0x80, 0xC0)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "finished_line_share",
)


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    columns = (
        _byte_features(texts) | _word_features(Words(texts)) | _line_features(texts)
    )
    return np.column_stack([columns[name] for name in FEATURES])


def _byte_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = counts.sum(axis=1)
    n_chars = np.maximum(n_bytes - counts[:, CONTINUATION_BYTES].sum(axis=1), 1)
    probabilities = counts / np.maximum(n_bytes, 1)[:, None]
    entropy = -(probabilities * np.log2(np.where(counts, probabilities, 1))).sum(axis=1)
    class_ratios = {
        name: counts[:, list(members)].sum(axis=1) / n_chars
        for name, members in BYTE_CLASSES.items()
    }
    return class_ratios | {"byte_entropy": entropy}


def _word_features(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_idx = words.owners()
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.first) / n_words

    def pack_keys(hash_values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return text_indices << 32 | (hash_values >> 32).view(np.int64)

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(n_words))
            / n_words
        )

    trigram_keys = pack_keys(mix64(hash_ngrams(hashes, 3)), text_idx[2:])[
        text_idx[2:] == text_idx[:-2]
    ]
    return {
        "n_words": words.counts,
        "mean_word_bytes": mean_per_text(lengths),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths > 20),
        "stutter_share": adjacent_duplicate_ratio(pack_keys(hashes, text_idx)),
        "repeated_word_share": adjacent_duplicate_ratio(
            np.sort(pack_keys(hashes, text_idx))
        ),
        "repeated_triple_share": adjacent_duplicate_ratio(np.sort(trigram_keys)),
    }


def _line_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    def count_lines(text: bytes) -> tuple[int, int, int]:
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        return (
            max(len(lines), 1),
            len(lines) - len(set(lines)),
            sum(line.endswith(SENTENCE_ENDS) for line in lines),
        )

    n_lines, n_duplicates, n_punctuated = np.array(list(map(count_lines, texts))).T
    return {
        "repeated_line_share": n_duplicates / n_lines,
        "finished_line_share": n_punctuated / n_lines,
    }
