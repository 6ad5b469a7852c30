"""Detects benchmark contamination in documents using an Aho-Corasick automaton over all benchmark items.

Items and documents are normalised the same way: A-Z are lowercased, and a word is a run of ASCII letters,
digits and any non-ASCII characters. The automaton contains every sliding window (word n-gram) of each item.
It scans each document once regardless of the number of items, and documents are never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema, utf8
from tastemill.operators.joins import unique_column_name
from tastemill.runtime import materialize

WINDOW_WORDS = 10

# Bytes of window text per automaton. The automaton uses about 70 times this much memory in each Python worker.
AUTOMATON_BYTES = 4 << 20

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALISATION_TABLE = bytes(
    code if WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()

CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    result: str = "contamination",
) -> DataFrame:
    """Add a struct column ``result`` describing the overlap between each row's ``text`` and the benchmark.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. Text
    shorter than ``window`` words yields one window; null text or text with no words yields none. The struct has
    ``n_words``, ``n_hit`` (words covered by any match), the matched ``item_ids`` sorted as strings, and the
    matched ``spans`` as end-exclusive word offsets and code point offsets into the original text.

    Null text has zero words. Rows are processed independently, so ids may be null or duplicated. Duplicate items
    count once; an item with a null id still matches but is not listed. An empty benchmark matches nothing.
    Other columns are preserved, but an existing ``result`` column is overwritten.

    If the benchmark's windows exceed ``automaton_bytes``, the documents are scanned in multiple passes.
    """
    sc = documents.sparkSession.sparkContext
    marked_df = documents.withColumn(
        result, F.lit(None).cast(f"struct<{CONTAMINATION_SCHEMA}>")
    )
    for index, windows in enumerate(
        _collect_window_chunks(
            _extract_item_windows(benchmark, fields, window), automaton_bytes
        )
    ):
        scan_udf = _make_scan_udf(sc.broadcast(build_automaton(windows)))
        marked_df = (materialize(marked_df) if index else marked_df).withColumn(
            result, scan_udf(utf8(), result)
        )
    return marked_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows in which :func:`mark_contamination` finds a match, preserving all input columns."""
    result = unique_column_name("contamination", documents)
    marked_df = mark_contamination(documents, benchmark, result=result, **options)
    return marked_df.filter(F.col(result)["n_hit"] == 0).drop(result)


def normalise(text: bytes) -> str:
    """Return the ASCII-lowercased words, separated and padded by single spaces, with one character per byte."""
    padded = b" " + text.translate(NORMALISATION_TABLE) + b" "
    while len(collapsed := padded.replace(b"  ", b" ")) < len(padded):
        padded = collapsed
    return padded.decode("latin-1")


def build_automaton(windows: Iterable[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """Build an automaton from (window, item id) pairs. Each match carries the window's word count and item ids."""
    item_ids_by_window = defaultdict(set)
    for words, item_id in windows:
        item_ids_by_window[words].add(item_id)
    automaton = ahocorasick.Automaton()
    for words, item_ids in item_ids_by_window.items():
        automaton.add_word(
            f" {words} ", (words.count(" ") + 1, tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def scan_text(
    automaton: ahocorasick.Automaton, text: bytes, prev_result: dict | None = None
) -> dict:
    """Return the contamination result for one text, merged with any result from a previous pass."""
    normalised = normalise(text)
    n_words = normalised.count(" ") - 1
    matches = list(automaton.iter(normalised)) if len(automaton) else []
    result = prev_result or {
        "n_words": n_words,
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    if not matches:
        return result

    hit_mask = np.zeros(n_words, dtype=bool)
    for span in result["spans"]:
        hit_mask[span["first_word"] : span["end_word"]] = True
    item_ids = set(result["item_ids"])
    words_before = (
        np.cumsum(np.frombuffer(normalised.encode("latin-1"), np.uint8) == ord(" ")) - 1
    )
    for match_end, (window_size, matched_ids) in matches:
        hit_mask[words_before[match_end] - window_size : words_before[match_end]] = True
        item_ids.update(matched_ids)

    word_spans = [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
    spans = [
        {
            "first_word": start,
            "end_word": end,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ]
    return {
        "n_words": n_words,
        "n_hit": int(hit_mask.sum()),
        "item_ids": sorted(item_ids),
        "spans": spans,
    }


def _extract_item_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    def extract_windows(text: bytes) -> list[str]:
        words = normalise(text).split(" ")[1:-1]
        n_windows = max(len(words) - window + 1, 1) if words else 0
        return [" ".join(words[start : start + window]) for start in range(n_windows)]

    @F.arrow_udf("array<string>")
    def extract_windows_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_windows, texts.to_pylist()), pa.list_(pa.string()))

    texts_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, fields))).alias("text"),
    )
    return texts_df.select(
        F.explode(extract_windows_udf("text")).alias("words"), "item_id"
    )


def _collect_window_chunks(windows_df: DataFrame, chunk_bytes: int) -> Iterator[list]:
    """Measure the windows' total size, then collect them to the driver in chunks of about ``chunk_bytes``."""
    materialized_df = materialize(windows_df)
    n_chunks = (
        1
        + (materialized_df.agg(F.sum(F.length("words"))).first()[0] or 0) // chunk_bytes
    )
    for chunk_id in range(n_chunks):
        yield materialized_df.filter(
            F.pmod(F.xxhash64("words", "item_id"), F.lit(n_chunks)) == chunk_id
        ).collect()


def _make_scan_udf(automaton: Broadcast) -> Callable[..., Column]:
    result_type = pa.struct(arrow_schema(CONTAMINATION_SCHEMA))

    @F.arrow_udf(CONTAMINATION_SCHEMA)
    def scan(texts: pa.Array, prev_results: pa.Array) -> pa.Array:
        pairs = zip(texts, prev_results.to_pylist(), strict=True)
        return pa.array(
            [scan_text(automaton.value, text.as_py(), prev) for text, prev in pairs],
            result_type,
        )

    return scan
