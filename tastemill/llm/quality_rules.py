"""Removes boilerplate lines repeated across a host's documents and applies rule-based quality filters.

Uses only built-in Spark functions. Line frequencies are counted by shuffling hashes rather than text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import WORD, let, text_or_empty, split_words
from tastemill.operators.joins import (
    materialize_distinct_keys,
    lookup_join,
    unique_column_name,
)
from tastemill.runtime import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for line removal and document filtering.

    A line is removed if it appears in more than ``line_documents`` documents of its host and in more than
    ``line_share`` of them. A document fails if it has fewer than ``min_words`` words or more than
    ``repeat_share`` of them are in repeated n-grams. It is flagged as ``depleted`` if removed lines account
    for more than ``removed_share`` of its characters.
    """

    line_documents: int = 4
    line_share: float = 0.01
    min_words: int = 50
    repeat_share: float = 0.5
    removed_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``text`` quality metrics, a ``kept`` flag and ``clean_text`` to every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur more than once in the
    text), ``base_failed``, ``n_removed_lines`` and ``depleted``. ``kept`` is true unless ``base_failed`` or
    ``depleted`` is set. ``clean_text`` is the text with its host's frequent lines removed.

    Lines are normalized to lowercase letters for comparison; lines without letters are never removed. Identical
    texts within a host count as one document, so duplicates do not inflate line frequencies and all get the
    same result. Ids are not read. Null text has no words, fails the rules and stays null. Rows with a null
    host are grouped as one host. Other columns are preserved unless an output column has the same name.
    """
    key_col, metrics_col, removed_col = (
        unique_column_name(name, documents)
        for name in ("document", "figures", "removed")
    )
    metrics_df = documents.withColumns(
        {
            key_col: _document_key(host_col),
            metrics_col: compute_text_metrics(text_or_empty(), limits),
        }
    )
    joined_df = lookup_join(
        metrics_df,
        _find_lines_to_remove(documents, host_col, limits).toDF(key_col, removed_col),
        key_col,
        "left",
    )

    positions = F.col(removed_col)["position"]
    removed_chars = F.aggregate(
        F.col(removed_col)["n_chars"], F.lit(0), lambda total, n_chars: total + n_chars
    )
    exceeds_removal_limit = F.coalesce(
        removed_chars > limits.removed_share * F.col(key_col)["n_chars"], F.lit(False)
    )
    result_exprs = {
        "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        "depleted": exceeds_removal_limit,
        "kept": ~F.col(metrics_col)["base_failed"] & ~exceeds_removal_limit,
        "clean_text": F.when(
            positions.isNotNull(), _remove_lines(text_or_empty(), positions)
        ).otherwise(F.col("text")),
    }
    metric_exprs = {
        name: F.col(metrics_col)[name]
        for name in metrics_df.schema[metrics_col].dataType.names
    }
    return joined_df.withColumns(metric_exprs | result_exprs).drop(
        key_col, metrics_col, removed_col
    )


def filter_by_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with their original columns and cleaned ``text``."""
    nested_df = documents.select(
        F.struct("*").alias("row"), "text", F.col(host_col).alias("host")
    )
    filtered_df = apply_quality_rules(nested_df, "host", limits).filter("kept")
    return filtered_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def compute_text_metrics(
    text: Column, limits: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of the metrics that depend only on the text, plus the ``base_failed`` flag."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column, n_repeat_words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": let(
                lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
            ),
            "n_repeat_words": n_repeat_words,
        }
        failed = (F.size(words) < limits.min_words) | (
            n_repeat_words > limits.repeat_share * F.size(words)
        )
        return F.struct(
            *(n.cast("long").alias(name) for name, n in counts.items()),
            failed.alias("base_failed"),
        )

    return let(
        split_words(text),
        lambda words: let(
            _count_repeat_words(words), lambda count: build_metrics(words, count)
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by a 32-bit hash and comparing text only when hashes match."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    hash_and_start = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32)
        + start,
    )
    candidate_starts = F.transform(
        _keep_duplicate_keys(hash_and_start, lambda packed: F.shiftright(packed, 32)),
        lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        ),
    )
    repeated_ngrams = _keep_duplicate_keys(
        candidate_ngrams, lambda ngram: ngram["words"]
    )
    word_positions = F.transform(
        repeated_ngrams,
        lambda ngram: F.array(
            *(ngram["at"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _keep_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, idx: key(item).isin(
                key(F.get(sorted_items, idx - 1)), key(F.get(sorted_items, idx + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _document_key(host_col: str) -> Column:
    text = text_or_empty()
    return F.struct(
        F.xxhash64(host_col).alias("host"),
        F.xxhash64(text).alias("hash"),
        F.length(text).alias("n_chars"),
    )


def _find_lines_to_remove(
    documents: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return the key of each document that has frequent lines, with the positions and lengths of those lines."""
    letters = F.regexp_replace(F.lower("content"), r"[^\p{L}\p{M}]+", "")
    lines = materialize(
        documents.select(
            _document_key(host_col).alias("document"),
            F.split(text_or_empty(), "\n").alias("contents"),
        )
        .select("document", F.posexplode("contents").alias("position", "content"))
        .select(
            "document",
            "position",
            F.length("content").alias("n_chars"),
            let(
                letters,
                lambda letters: F.when(
                    letters != "", F.xxhash64("document.host", letters)
                ),
            ).alias("line"),
        )
    )
    frequent_lines = lookup_join(
        lines,
        materialize_distinct_keys(_find_frequent_lines(lines, limits), "line"),
        "line",
        "left_semi",
    )
    return frequent_lines.groupBy("document").agg(
        F.collect_set(F.struct("position", "n_chars"))
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    occurrences = lines.select("document.host", "document.hash", "line")
    host_doc_counts = occurrences.groupBy("host").agg(
        F.count_distinct("hash").alias("in_host")
    )
    line_doc_counts = (
        occurrences.filter("line is not null")
        .groupBy("host", "line")
        .agg(F.count_distinct("hash").alias("n"))
    )
    repeated_lines = line_doc_counts.filter(F.col("n") > limits.line_documents)
    return lookup_join(repeated_lines, host_doc_counts, "host").filter(
        F.col("n") > limits.line_share * F.col("in_host")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
