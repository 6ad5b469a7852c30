"""Groups near-duplicate documents by SimHash fingerprints, matched through Golay-code fuzzy hashing.

If two fingerprints within Hamming distance ``d`` are split into ``d + 1`` segments, at least one segment
is identical in both. For ``d`` up to 4, one such segment is followed by 23 bits that differ in at most two
positions and therefore decode to a common Golay codeword. Each blocking key combines a segment with the
index of a codeword near the next 23 bits. Fingerprints are self-joined on these keys and the distance of
each candidate pair is verified. There are no false negatives.

Fingerprints are deduplicated before matching. Hot keys skip the pairwise self-join: their fingerprints are
matched by probing the bit patterns within half the distance, which yields the same connected components.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemill.llm import golay
from tastemill.llm.columns import utf8
from tastemill.llm.components import connected_components
from tastemill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    unique_column_name,
)
from tastemill.runtime import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SUPPORTED_DISTANCE = 4

# A key with more fingerprints than this is hot. At 30 billion documents, random collisions give about 20 per key.
CROWD = 64
SHINGLES_AT_ONCE = 1 << 16


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is
    identified by its lowest ``doc_id``. Null, empty and blank texts have fingerprint 0, which is matched like
    any other. Duplicate rows are preserved. Rows with a null id belong to a component but are ignored when
    choosing its id. Other columns are not read, and empty input produces empty output.
    """
    clustered = _assign_components(
        documents.select(
            "doc_id", fingerprint(utf8(), shingle_words).alias("fingerprint")
        ),
        max_distance,
    )
    components = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(clustered, components, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each component, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, and identical rows are deduplicated.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    key_col = unique_column_name("identity", documents)
    fingerprinted = documents.select(
        row_key.alias(key_col), fingerprint(utf8(), shingle_words).alias("fingerprint")
    )
    canonical = (
        _assign_components(fingerprinted, max_distance)
        .groupBy("root")
        .agg(F.min(key_col).alias(key_col))
    )
    return (
        documents.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(canonical.select(key_col), key_col)
        .drop(key_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a binary text column."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text)


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. A bit is set if over half of the shingle hashes set it.

    ASCII letters are lowercased and duplicate shingles are all counted. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for _ in range(0, len(words), SHINGLES_AT_ONCE):
        hash_batch = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
    return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``one``, ``other``) between distinct fingerprints within ``max_distance``.

    Redundant edges may be omitted, but the connected components match those of the full edge set.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    golay_code = golay.GolayCode()

    def add_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for row_idx, keys in fuzzy_keys(
                golay_code, values.view(np.uint64), max_distance
            ):
                yield pa.record_batch(
                    [values[row_idx], keys.view(np.int64)], ["one", "key"]
                )

    keyed = fingerprints.select("fingerprint").mapInArrow(
        add_blocking_keys, "one long, key long"
    )
    key_counts = materialize(
        keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = materialize(lookup_join(keyed, broadcast_if_small(key_counts), "key"))

    non_skewed = collisions.filter(F.col("size") <= CROWD).select("key", "one")
    pairs = (
        non_skewed.join(non_skewed.toDF("key", "other"), "key")
        .filter("one < other")
        .select("one", "other")
    )
    skewed = collisions.filter(F.col("size") > CROWD).select("one").distinct()
    candidates = pairs.union(_pair_by_multi_probe(skewed, max_distance))
    return candidates.filter(
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))).between(1, max_distance)
    )


def fuzzy_keys(
    golay_code: golay.GolayCode, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint indices and blocking keys for each segment, with one or six keys per fingerprint."""
    n_segments = max(max_distance + 1, 2)
    for segment in range(n_segments):
        start = segment * BITS // n_segments
        width = (segment + 1) * BITS // n_segments - start
        rotated = fingerprints >> start | fingerprints << (-start % BITS)
        row_idx, codeword_idx = golay_code.nearby_indices(
            rotated >> width & (1 << golay.WORD_BITS) - 1
        )
        segment_bits = rotated[row_idx] & (1 << width) - 1
        yield row_idx, (
            segment_bits << golay.INDEX_BITS | codeword_idx
        ) * n_segments + segment


def _pair_by_multi_probe(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Probe all bit patterns within half the distance, pairing each fingerprint with the one nearest each probe.

    Any two matching fingerprints share a probe, and both are connected to the fingerprint nearest to it.
    The number of fingerprints per probe is bounded by the number of masks: 65 for a distance of 2.
    """
    masks = F.lit(
        golay.generate_flip_masks(BITS, (max_distance + 1) // 2).view(np.int64)
    )
    probe_window = Window.partitionBy(F.col("one").bitwiseXOR(F.col("mask"))).orderBy(
        F.bit_count("mask"), "one"
    )
    return fingerprints.withColumn("mask", F.explode(masks)).select(
        "one", F.first("one").over(probe_window).alias("other")
    )


def _assign_components(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``root`` column with the lowest fingerprint in each row's connected component."""
    materialized = materialize(fingerprinted)
    edges = link_fingerprints(
        materialize(materialized.select("fingerprint").distinct()), max_distance
    )
    roots = broadcast_if_small(connected_components(edges).toDF("fingerprint", "root"))
    return lookup_join(materialized, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
