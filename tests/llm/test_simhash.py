"""Test that fuzzy hashing produces the same connected components as an all-pairs fingerprint comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tastemill.llm import components, golay, jobs, simhash
from tastemill.llm.components import connected_components
from tastemill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tastemill.runtime import create_local_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, configured, collect_rows

GOLAY_CODE = golay.GolayCode()


def keys_by_position(key_batches):
    keys = defaultdict(set)
    for positions, values in key_batches:
        for position, key in zip(positions.tolist(), values.tolist(), strict=True):
            keys[position].add(key)
    return keys


def test_golay_words_decode_within_three_bits_and_have_one_or_six_keys():
    words = np.random.default_rng(1).integers(1 << 23, size=20_000, dtype=np.uint64)

    codewords = GOLAY_CODE.decode(words)

    assert not golay.compute_syndromes(codewords).any()
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert np.bitwise_count(codewords[codewords > 0]).min() == 7
    assert set(
        map(len, keys_by_position([GOLAY_CODE.nearby_indices(words)]).values())
    ) == {1, 6}


@pytest.mark.parametrize(
    ("max_distance", "n_centres"), [(0, 3), (1, 20), (2, 20), (3, 5), (4, 1)]
)
def test_fingerprints_within_max_hamming_distance_share_a_key(max_distance, n_centres):
    masks = golay.generate_flip_masks(64, max_distance)
    for centre in np.random.default_rng(2).integers(
        1 << 64, size=n_centres, dtype=np.uint64
    ):
        has_shared_key = np.zeros(len(masks), dtype=bool)
        for positions, keys in simhash.fuzzy_keys(
            GOLAY_CODE, centre ^ masks, max_distance
        ):
            has_shared_key[positions[np.isin(keys, keys[positions == 0])]] = True
        assert has_shared_key.all()


@pytest.mark.parametrize(("max_distance", "crowd"), [(2, 64), (2, 2), (1, 2), (3, 8)])
def test_dense_cluster_and_chain_components_match_brute_force(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(3)

    def flip_random_bits(value, bits, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
        )

    variable_bits, centre, fingerprints = (
        rng.sample(range(64), 22),
        rng.getrandbits(64),
        [0, 2**64 - 1, 2**63],
    )
    for _ in range(200):
        fingerprints.append(flip_random_bits(fingerprints[-1], range(64), 4))
    fingerprints += [flip_random_bits(centre, variable_bits, 7) for _ in range(250)]
    signed_fingerprints = {
        value: value
        for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    }

    edges = collect_rows(
        link_fingerprints(
            create_local_dataframe(spark, zip(signed_fingerprints), "fingerprint long"),
            max_distance,
        )
    )

    assert brute_force.min_reachable_nodes(
        signed_fingerprints, edges
    ) == brute_force.cluster_fingerprints(signed_fingerprints, max_distance)


def test_connected_components_handles_long_chains_and_hub_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 20)
    nodes = random.Random(4).sample(range(-1000, 1000), 700)
    edges = [*zip(nodes[:150], nodes[1:151]), *zip(nodes[200:300], nodes[202:302])]
    edges += [(5000, node) for node in nodes[400:]] * 2 + [(7777, 7777)]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }

    with configured(spark, spark_conf):
        roots = collect_rows(
            connected_components(
                create_local_dataframe(spark, [*edges, (None, 1)], "a long, b long")
            )
        )

    expected = brute_force.min_reachable_nodes([*nodes, 5000], edges)
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_edge_cases_match_brute_force(spark, monkeypatch, shingle_words):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1000)
    rows = corpus.generate_edge_case_documents()
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*rows, *rows[-3:], (None, "")])
    )

    groups = collect_rows(group_near_duplicates(documents_df, shingle_words))

    fingerprints = {
        doc_id: brute_force.compute_simhash(text, shingle_words)
        for doc_id, text in rows
    }
    component_ids = brute_force.cluster_fingerprints(fingerprints)
    assert (
        len(set(component_ids.values())) < len(set(fingerprints.values())) < len(rows)
    )
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in rows + rows[-3:]
    ]
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ]
    assert_same_rows(unsigned_rows, [*expected, (None, 0, component_ids[rows[0][0]])])


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b c"),
        (9, "A b  c"),
        (4, "a B c"),
        (4, "a B c"),
        (5, None),
        (6, ""),
        (None, "only one"),
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*rows, (4, "same id, other text")])
    )

    deduplicated_df = drop_near_duplicates(documents_df)

    assert deduplicated_df.columns == documents_df.columns
    expected = [(4, "a B c"), (5, None), (None, "only one"), (4, "same id, other text")]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)
    corpus.assert_columns_preserved(deduplicated_df)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="between 0 and 4"):
        link_fingerprints(create_local_dataframe(spark, [], "fingerprint long"), 5)


def test_job_matches_brute_force(spark, medium_dir):
    documents = corpus.read(medium_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in documents
    }
    component_ids = brute_force.cluster_fingerprints(fingerprints)

    assert len(set(component_ids.values())) < len(documents)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(
        collect_rows(jobs.find_near_duplicates(spark, medium_dir)), expected
    )
