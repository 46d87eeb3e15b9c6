"""Test the Jaccard similarity join and connected components against brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from leadlight.llm import jaccard_join, staging
from leadlight.llm.components import connected_components
from leadlight.llm.jaccard_join import find_similar_pairs, find_similarity_components
from leadlight.llm.shingle_sets import ShingleSets
from leadlight.llm.staging import StagingArea
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    changed,
    documents,
    generate_words,
    words_of,
)
from tests.support import make_dataframe, to_sorted_tuples


def shingle_set(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    exact_threshold = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= exact_threshold * len(a | b)
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicates():
    """Generate clusters of near-duplicate texts with many pairs close to the similarity threshold.

    Each variant is an edit of a random earlier text in its cluster.
    """
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate([6, 12, 25, 40, 60, 120, 400]):
        members = [generate_words(cluster_id, length)]
        for edit_id in range(25):
            parent = rng.choice(members)
            edited = changed(
                parent, rng.sample(range(length), rng.randint(0, 2)), edit_id
            )
            members.append(
                edited[rng.randint(0, 1) :]
                + generate_words(99, rng.choice([0, 0, 1, 4]))
            )
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "width, threshold, max_broadcast", [(3, 0.9, 1 << 20), (5, 0.8, 0)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, threshold, max_broadcast
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(staging, "SIEVE_WORDS", max_broadcast + 1)
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 4)
    texts = make_near_duplicates()
    sets = [shingle_set(text, width) for text in texts]
    labels = label_connected_components(
        len(sets), brute_force_similar_pairs(sets, threshold)
    )
    components_df = find_similarity_components(
        documents(spark, texts), width=width, threshold=threshold
    )
    assert sorted(to_sorted_tuples(components_df)) == [
        (n, len(sets[n]), labels[n]) for n in range(len(sets))
    ]


def test_representative_pairs_expand_to_all_similar_pairs(spark):
    texts = make_near_duplicates()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), width=2, threshold=0.75
    )
    pairs = {(row.left_id, row.right_id) for row in pairs_df.collect()}
    representatives = {
        row.doc_id: row.representative_id for row in members_df.collect()
    }
    expanded_pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if representatives[i] == representatives[j]
        or tuple(sorted((representatives[i], representatives[j]))) in pairs
    ]
    assert expanded_pairs == brute_force_similar_pairs(
        [shingle_set(text, 2) for text in texts], 0.75
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_overlaps = ShingleSets.overlaps

    def spy_overlaps(sets, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(sets, pairs)

    monkeypatch.setattr(ShingleSets, "overlaps", spy_overlaps)
    texts = [
        changed(generate_words(0, 200), [edit_id % 200], edit_id)
        for edit_id in range(600)
    ]
    components_df = find_similarity_components(documents(spark, texts))
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50, 99)), (7, 7)]
    edges_df = make_dataframe(spark, "left_id long, right_id long", edges)
    with StagingArea(spark) as staging_area:
        actual = to_sorted_tuples(connected_components(edges_df, staging_area))
    expected = enumerate(label_connected_components(100, edges))
    assert sorted(actual) == [
        (node, label) for node, label in expected if node != label
    ]


def test_handles_edge_cases_and_empty_input(hostile, no_documents):
    actual = {
        row.doc_id: row.component_id
        for row in find_similarity_components(hostile).collect()
    }
    assert actual == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert find_similarity_components(no_documents).count() == 0
