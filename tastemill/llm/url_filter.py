"""Allows or blocks URLs by host and path rules, using equi-joins on hashes instead of pattern matching.

Each URL is expanded into host-suffix/path-prefix expressions, one per distinct rule shape (host label
count and path length). A semi-join on hash prefixes discards nearly all of them, using a lookup table
that stays small even for millions of rules. The remaining candidates are verified by their full digest.
"""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    broadcast_if_small,
    materialize_distinct_keys,
    lookup_join,
)
from tastemill.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
PREFIX_BYTES = 4

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return _lowercase_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path: the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to
    block rules, then to the lexicographically last rule. Unmatched URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules without a
    host are ignored, a null path is treated as empty, and an unknown verdict raises an error. Rules are
    deduplicated; input rows are not. Other columns pass through, unless an output column replaces them.
    """
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes))
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    expressions = _expand_url_expressions(
        parsed_pages.select("url", "host", "path"), _collect_rule_shapes(hashed_rules)
    )
    with_prefix = expressions.withColumn(
        "prefix", _hash_prefix(F.col("expression"), prefix_bytes)
    )
    candidates = lookup_join(
        with_prefix,
        materialize_distinct_keys(hashed_rules, "prefix"),
        "prefix",
        "left_semi",
    )
    matches = lookup_join(
        candidates.select("url", F.sha2("expression", 256).alias("digest")),
        broadcast_if_small(hashed_rules.select("digest", "rule", "verdict")),
        "digest",
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    return lookup_join(parsed_pages, best_matches, "url", "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, group), F.lit(""))


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _url_expression(host: Column, path: Column) -> Column:
    """Concatenate a URL's host and path with a separator that cannot occur in either."""
    return F.concat_ws("#", host, path)


def _hash_prefix(expression: Column, prefix_bytes: int) -> Column:
    return F.conv(
        F.substring(F.sha2(expression, 256), 1, 2 * prefix_bytes), 16, 10
    ).cast("long")


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lowercase_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.format_string(
            "the rule for %s neither allows nor blocks", F.concat(host, path)
        )
    )
    return (
        rules.filter(F.col("host") != "")
        .select(
            F.concat(host, path).alias("rule"),
            F.when(verdict.isin(ALLOW, BLOCK), verdict)
            .otherwise(verdict_error)
            .alias("verdict"),
            F.sha2(_url_expression(host, path), 256).alias("digest"),
            _hash_prefix(_url_expression(host, path), prefix_bytes).alias("prefix"),
            _count_host_labels(host).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .distinct()
    )


def _collect_rule_shapes(hashed_rules: DataFrame) -> Column:
    """Collect the distinct (host label count, path length) pairs; the longest rule bounds their number."""
    shapes = np.array(
        hashed_rules.select("n_labels", "path_length").distinct().collect(),
        dtype=np.int32,
    ).reshape(-1, 2)
    return F.arrays_zip(
        F.lit(shapes[:, 0]).alias("n_labels"), F.lit(shapes[:, 1]).alias("path_length")
    )


def _expand_url_expressions(urls: DataFrame, shapes: Column) -> DataFrame:
    host, path, n_labels, path_length = map(
        F.col, ("host", "path", "n_labels", "path_length")
    )
    host_suffix = F.array_join(F.slice(F.split(host, r"\."), -n_labels, n_labels), ".")
    return (
        urls.select("*", F.inline(shapes))
        .filter(
            (path_length <= F.length(path)) & (n_labels <= _count_host_labels(host))
        )
        .select(
            "url",
            _url_expression(host_suffix, F.left(path, path_length)).alias("expression"),
        )
    )
