"""Corpus jobs. Each applies one operator to a full table in the data directory and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    decontamination,
    main_text,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    records,
    simhash,
    substrings,
    url_filter,
)
from tastemill.llm.columns import split_words
from tastemill.llm.tables import read_table
from tastemill.llm.tokens import Encoder
from tastemill.runtime import resolve_output_folder, create_local_dataframe

# Default URL rules as (verdict, host, path), used when no rules table is provided.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Hold out one in every N documents when training the quality model.
HOLD_OUT_EVERY = 5
QUALITY_THRESHOLD = 0.3


def filter_urls(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL.

    ``rules`` is the path to a Parquet table of verdict, host and path that replaces the default rules.
    """
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else create_local_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    )
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def extract_page_texts(
    spark: SparkSession, data_dir: str, *, sampled_pages: int = main_text.SAMPLED_PAGES
) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit_block_labeller(pages, sampled_pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or mostly their source's boilerplate."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    quality_df = quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    return quality_df.select(
        "doc_id", *metric_columns, "kept", "n_removed_lines", "depleted"
    )


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = quality_classifier.MAX_EXAMPLES,
) -> DataFrame:
    """Train a quality classifier on the labels with a 20% holdout, then score every document."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0
    model = quality_classifier.fit_quality_model(
        documents, labels.filter(~held_out), max_examples
    )
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = substrings.MIN_WORDS
) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_words
    )
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def find_personal_data(
    spark: SparkSession, data_dir: str, *, min_score: int = pii.MIN_SCORE
) -> DataFrame:
    """Detect PII in each document: addresses and card, phone and account numbers."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.mark_personal_data(
        read_table(spark, data_dir, "documents"), min_score
    ).select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        F.sha2(pii.format_spans(spans, pii.BASE_KINDS), 256).alias("base_sha256"),
        pii.format_spans(spans).alias("spans"),
    )


def find_benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and report a count and hash of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap_df = decontamination.mark_contamination(
        documents, benchmark, window=window
    ).select("doc_id", "contamination.*")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = packing.CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible and return each chunk's position."""
    return packing.build_packing_layout(
        read_table(spark, data_dir, "documents"), Encoder(spark, tokenizer), capacity
    )


def write_token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as binary records of token ids, then read them back and return a summary of each record."""
    output_dir = resolve_output_folder(spark, output, "token-records")
    records.write_records(
        read_table(spark, data_dir, "documents"), Encoder(spark, tokenizer), output_dir
    )
    return records.read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
