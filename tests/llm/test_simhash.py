import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from chatterlake.llm import pivot_search, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def close(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def generate_clustered_fingerprints(seed):
    """Generate fingerprints that form dense clusters, one long chain and isolated points."""
    rng = random.Random(seed)
    fingerprints = {rng.getrandbits(64) for _ in range(100)} | {
        (1 << 2 * step) - 1 for step in range(33)
    }
    for _ in range(2):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 14)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
            for _ in range(250)
        }
    return sorted(map(signed, fingerprints))


ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            doc_id,
            f"{generate_prose(doc_id % 4, 300)} {generate_prose(doc_id, doc_id % 7)}",
        )
        for doc_id in range(60)
    ),
    *(
        (doc_id, generate_prose(5, 40).upper() if doc_id % 2 else generate_prose(5, 40))
        for doc_id in range(60, 100)
    ),
    (100, generate_prose(6, 70_000)),
]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_reference_simhash(text) for _, text in ROWS]
    components = groups(fingerprints, close(set(fingerprints), 2))
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(ROWS, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in docs_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(ROWS, fingerprints)
    ]


def test_groups_match_brute_force(spark, many_tasks, expected):
    grouped_df = simhash.group_near_duplicates(
        documents(spark, ROWS, "fingerprint", "document")
    )
    assert_same_rows(
        grouped_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, expected):
    deduped_rows = simhash.drop_near_duplicates(
        documents(spark, ROWS, "document", "count")
    ).collect()
    representatives = {
        (doc_id, value)
        for doc_id, value, component_id in expected
        if doc_id == component_id
    }
    assert_same_rows(
        [(row.doc_id, compute_reference_simhash(row.text)) for row in deduped_rows],
        representatives,
    )
    assert all(row[:2] in ROWS and row[2:] == ("mine", "mine") for row in deduped_rows)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 2048), (2, 2048), (2, 16), (3, 64)]
)
def test_repartitioning_oversized_cells_preserves_connected_components(
    spark, distance, cell_size
):
    fingerprints = generate_clustered_fingerprints(distance)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_tuples(
        pivot_search.find_spanning_edges(fingerprints_df, distance, cell_size)
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, close(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [1, 2, 5])
def test_pivot_filter_returns_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = np.array(generate_clustered_fingerprints(7), np.int64)
    index_batches = pivot_search.find_close_pairs(
        np.zeros(len(fingerprints)), fingerprints.view(np.uint64), distance
    )
    pairs = [
        tuple(sorted(pair))
        for left, right in index_batches
        for pair in zip(fingerprints[left], fingerprints[right])
    ]
    assert sorted(pairs) == close(fingerprints.tolist(), distance)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(simhash.drop_near_duplicates(documents(spark, []))) == []
