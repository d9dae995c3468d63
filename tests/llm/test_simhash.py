import random

import numpy as np
import pytest
import xxhash

from fleetgauge.llm import hamming, plans
from fleetgauge.llm.hamming import find_spanning_edges
from fleetgauge.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    LONG_TEXT,
    tokenize_whitespace,
    make_documents,
    generate_text,
)
from tests.support import make_df, read_stored_rows, collect_sorted


def reference_simhash(text):
    words = tokenize_whitespace(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_fingerprint_chains(seed, count):
    """Generate chains of fingerprints, each within Hamming distance 3 of the previous one."""
    rng = random.Random(seed)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    while len(fingerprints) < count:
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= (
                sum(
                    1 << bit
                    for bit in rng.sample([*range(64), 0, 1, 62, 63], rng.randint(1, 3))
                )
                % 2**64
            )
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


def test_plan_matches_brute_force(spark, any_corpus_dir):
    rows = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read_stored_rows(any_corpus_dir, "documents")
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_components(fingerprints, find_close_pairs(fingerprints, 2))
    expected = []
    for doc_id, fingerprint in rows:
        ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(ids) - {None}, default=None),
                len(ids),
            )
        )
    actual = collect_sorted(plans.near_duplicate_components(spark, any_corpus_dir))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("distance", "per_task"), [(0, 1000), (2, 30), (3, 1000)])
def test_trie_join_components_match_all_pairs_comparison(spark, distance, per_task):
    fingerprints = generate_fingerprint_chains(distance, 400)
    edges = collect_sorted(
        find_spanning_edges(
            make_df(spark, "fingerprint BIGINT", zip(fingerprints)), distance, per_task
        )
    )
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs():
    hypercube = np.arange(2**12)
    edges = hamming._build_spanning_forest(
        hypercube, hypercube, depth=4, errors=0, budget=2
    ).to_pydict()
    assert edges == {"left": list(range(1, 2**12)), "right": [0] * (2**12 - 1)}


def test_keeps_one_document_per_component(spark):
    rows = [
        (7, LONG_TEXT),
        (3, f"{LONG_TEXT} more"),
        (3, f"{LONG_TEXT} more"),
        (None, LONG_TEXT),
        (9, generate_text(9, 80)),
    ]
    assert collect_sorted(drop_near_duplicates(make_documents(spark, rows))) == [
        rows[1],
        rows[4],
    ]
