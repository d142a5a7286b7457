"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hireledger.llm.frames import materialize_parquet
from hireledger.llm.queries import simhash_groups
from hireledger.llm.simhash import (
    near_duplicate_groups,
    near_duplicate_edges,
    with_fingerprint,
    remove_near_duplicates,
)
from tests.helpers import row_multiset, make_df, rows, read_stored_rows
from tests.llm.corpus import documents, prose


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def brute_force_pairs(fingerprints: list[int], max_distance: int):
    """Return the index pairs of all fingerprints within Hamming distance ``max_distance``."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance))


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        " ",
        "One",
        "a\vB",
        "a b c d",
        "É x y\x1cz w",
        "a b " * 9,
        prose(1, 70_000),
    ]
    actual = rows(with_fingerprint(documents(spark, texts)).select("fingerprint"))
    assert [value % 2**64 for (value,) in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 512), (3, 40), (1, 40), (0, 8)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, cell_size):
    rng = random.Random(3)
    centres = [0] * 40 + [rng.getrandbits(64) for _ in range(60)]
    unsigned = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 7))
        for i in range(2000)
    }
    fingerprints = np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = rows(
        near_duplicate_edges(fingerprints_df, max_distance, cell_size=cell_size)
    )
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_pairs(fingerprints, max_distance)
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


def test_sample_groups_match_brute_force(spark, sample_dir, either_join):
    ids, texts = zip(*(row[:2] for row in read_stored_rows(sample_dir, "documents")))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (
            ids[index],
            f"{fingerprints[index]:016x}",
            min(ids[member] for member in group),
        )
        for group in reference_components(
            range(len(ids)), brute_force_pairs(fingerprints, 3)
        )
        for index in group
    ]
    assert row_multiset(simhash_groups(spark, sample_dir)) == Counter(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, either_join):
    groups = materialize_parquet(near_duplicate_groups(odd_docs))
    singletons = [(doc_id, doc_id) for doc_id in (3, 4, 5, 6, 10, 10, None)]
    expected = [(0, 0), (1, 0), (2, 0), (11, 11), (12, 11), *singletons]
    assert row_multiset(groups.select("doc_id", "component_id")) == Counter(expected)
    canonical_docs = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 12)")
    assert row_multiset(remove_near_duplicates(odd_docs, groups)) == Counter(
        set(rows(canonical_docs))
    )
    assert rows(remove_near_duplicates(no_docs, near_duplicate_groups(no_docs))) == []
