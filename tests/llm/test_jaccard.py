"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywise.llm import jaccard, queries
from tallywise.llm.components import connected_components
from tallywise.llm.jaccard import (
    hamming_lower_bound,
    overlap_if_similar,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tallywise.plans.bounded import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    collect_by_id,
    make_corpus,
    replace_random_words,
    make_random_text,
    tokenise_words,
)
from tests.support import load


def shingles(text):
    words = tokenise_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_components(texts):
    """Return the shingle sets, the edges with their Jaccard similarity, and each text's component label."""
    shingle_sets = list(map(shingles, texts))
    edges, labels = {}, list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            edges[a, b] = overlap / len(shingle_sets[a] | shingle_sets[b])
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return shingle_sets, edges, labels


@pytest.fixture(scope="module")
def texts():
    """Return duplicates, near-threshold variants, sliding windows, texts sharing a passage, and pairs at exactly 0.75."""
    base_text = make_random_text(1, 100)
    chain_words = make_random_text(2, 400).split()
    boundary_words = make_random_text(3, 44).split()
    return [
        *[base_text] * 20,
        base_text.upper(),
        *(
            replace_random_words(base_text, 1 + seed % 4, seed, choices=2)
            for seed in range(120)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 320, 9)),
        *(
            f"{make_random_text(4, 80)} {make_random_text(seed, 10 + seed % 9)}"
            for seed in range(100, 130)
        ),
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
        *["one two", "One\ttwo ", "one two three", "a " * 50, "a " * 5, "a " * 4],
        make_random_text(5, 30_000),
        replace_random_words(make_random_text(5, 30_000), 500, 0),
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    "star_size", [1024, 1], ids=["with leaders", "with hardly any"]
)
def test_clusters_match_brute_force_components(spark, texts, star_size, monkeypatch):
    monkeypatch.setattr(jaccard, "STAR_SIZE", star_size)
    shingle_sets, _, labels = brute_force_components(texts)
    actual = collect_by_id(
        cluster_near_duplicates(make_corpus(spark, texts), sizing=TINY_SIZING)
    )
    expected = [
        (len(shingle_sets[n]), label, labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]
    assert [actual[n][2:] for n in range(len(texts))] == expected


def test_pairs_and_members_cover_all_edges(spark, texts):
    shingle_sets, edges, _ = brute_force_components(texts)
    pairs, members = find_similar_pairs(make_corpus(spark, texts), sizing=TINY_SIZING)
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted(map(tuple, pairs.collect())) == sorted(
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    )
    for n, row in collect_by_id(members).items():
        assert (row.representative, row.n_links) == (
            representatives[n],
            sum(n in pair for pair in edges),
        )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    documents = make_corpus(
        spark,
        [make_random_text(1, 30)] * 2 + [make_random_text(2, 30)] * 2 + [None] * 2,
        [None, 4, 7, 7, 9, 9],
    )
    actual = (
        cluster_near_duplicates(documents)
        .select("doc_id", "component_id", "component_size")
        .orderBy("doc_id")
    )
    assert actual.collect() == [
        (None, None, 2),
        (4, None, 2),
        (7, 7, 2),
        (7, 7, 2),
        (9, 9, 1),
        (9, 9, 1),
    ]
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, small):
    shingle_sets, _, labels = brute_force_components(
        load(small, "documents").sort_values("doc_id").text
    )
    actual = collect_by_id(queries.near_duplicate_groups(spark, small))
    assert [
        (actual[n].n_shingles, actual[n].component_id) for n in sorted(actual)
    ] == list(zip(map(len, shingle_sets), labels))


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    arrays = [np.array(sorted(side), np.int64) for side in (left, right)]
    overlap = len(left & right)
    assert hamming_lower_bound(*arrays, 3) <= len(left ^ right)
    assert overlap_if_similar(*arrays, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (2000, 2000),
    ]
    actual = dict(
        connected_components(local_table(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
