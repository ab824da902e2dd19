"""Test the prefix tree, similarity join and connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.components import connected_components
from hustings.llm.jaccard import JoinSettings, drop_near_duplicates, similar_documents
from hustings.llm.prefix_tree import BitSets, PrefixTree, to_bits
from hustings.runtime import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    generate_text,
    run_cases_concurrently,
)


def find_near_duplicates_brute_force(rows, n=5, threshold=Fraction(4, 5)):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[start : start + n]) for start in range(max(1, len(w) - n + 1)) if w}
        for w in words
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        min_doc_id = min({rows[j][0] for j in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), min_doc_id, len(neighbors[i])


def make_cluster_and_chain_rows():
    """Build a near-duplicate cluster with some borderline members, and a chain with disjoint ends."""
    base = generate_text(1, 120)
    chain = generate_text(2, 400).split()
    rows = [(n, make_near_duplicate(base, n, 1 + n % 3)) for n in range(150)]
    rows += [(n, make_near_duplicate(rows[n - 150][1], n, 1)) for n in range(150, 200)]
    return rows + [
        (700 - start, " ".join(chain[start : start + 100]))
        for start in range(0, 300, 8)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.randoms(use_true_random=True),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_prefix_tree_search_matches_brute_force(rng, threshold):
    base = set(rng.sample(range(200), rng.randint(1, 150)))
    sets = [
        base ^ set(rng.sample(range(200), rng.randrange(30))) or base for _ in range(6)
    ] * 2
    unencoded_counts = [rng.randrange(9) for _ in sets]
    row_indices, elements = np.array(
        [(i, e) for i, members in enumerate(sets) for e in members]
    ).T
    bitsets = BitSets(
        to_bits(row_indices, elements, (12, 200)),
        np.add(list(map(len, sets)), unencoded_counts),
    )
    actual = [
        (i, j)
        for i, probes in PrefixTree(bitsets).search(bitsets, threshold)
        for j in probes
    ]
    assert sorted(actual) == [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if len(a & b)
        >= threshold * (len(a | b) + unencoded_counts[i] + unencoded_counts[j])
    ]


WORDS = [f"w{n}" for n in range(104)]
THRESHOLD_BOUNDARY_ROWS = [
    *make_edge_case_documents(),
    (1, " ".join(WORDS)),
    (2, "\t\n".join(WORDS[:84]).upper()),
    (3, " ".join(WORDS[21:])),
    (4, "TWO\vwords"),
    (5, "É"),
    (6, "é"),
    (7, make_near_duplicate(generate_text(900, 30_000), 1, 50)),
    (None, "one"),
]
ORIGINAL_ROWS = [
    *make_edge_case_documents(),
    (2, make_near_duplicate(generate_text(3, 200), 1, 1)),
]
DUPLICATE_ROWS = [(doc_id, generate_text(3, 200)) for doc_id in (3, 4, None)]


@pytest.fixture(scope="module")
def joined(spark):
    def run_case(operator, rows, *options):
        return operator(documents(spark, rows), *options).collect()

    small_tile_settings = JoinSettings(shard_bytes=30_000, tile_shingles=4_000)
    yield from run_cases_concurrently(
        run_case,
        threshold=(similar_documents, THRESHOLD_BOUNDARY_ROWS),
        crowd_with_links=(
            similar_documents,
            make_cluster_and_chain_rows(),
            small_tile_settings,
            True,
        ),
        crowd=(
            similar_documents,
            make_cluster_and_chain_rows(),
            small_tile_settings,
            False,
        ),
        kept=(drop_near_duplicates, DUPLICATE_ROWS + ORIGINAL_ROWS),
        empty=(similar_documents, []),
    )


def test_join_handles_threshold_boundary_and_edge_cases(joined):
    actual = Counter(map(tuple, joined("threshold")))
    assert actual == Counter(find_near_duplicates_brute_force(THRESHOLD_BOUNDARY_ROWS))
    assert {(1, 100, 1, 1), (2, 80, 1, 1), (3, 79, 3, 0), (6, 1, 6, 0)} <= actual.keys()


def test_cluster_spanning_many_tiles_matches_brute_force(joined):
    expected = sorted(find_near_duplicates_brute_force(make_cluster_and_chain_rows()))
    assert sorted(map(tuple, joined("crowd_with_links"))) == expected
    assert sorted(map(tuple, joined("crowd"))) == [row[:3] for row in expected]


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark, joined):
    deduplicated_rows = joined("kept")
    assert list(deduplicated_rows[0].asDict()) == documents(spark, []).columns
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        set(ORIGINAL_ROWS)
    )


def test_empty_input_returns_no_rows(joined):
    assert joined("empty") == []


def test_threshold_is_an_exact_positive_fraction():
    assert JoinSettings(threshold=0.8).threshold == Fraction(4, 5)
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 200))]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        range(101, 200), 100
    )
