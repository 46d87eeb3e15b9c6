"""Test compact windows against their definition and passage removal against brute force."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm import passage_buckets, staging
from leadlight.llm import passages as passage_search
from leadlight.llm.arrays import to_list_array, mix64, lengths_to_offsets
from leadlight.llm.compact_windows import (
    MAX_DRIFT,
    build_compact_windows,
    similar_passages,
)
from leadlight.llm.passage_buckets import BucketTiles
from leadlight.llm.passages import PassageSearchConfig, remove_repeated_passages
from leadlight.llm.words import hash_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    changed,
    documents,
    generate_words,
    words_of,
)


def find_duplicate_word_positions(texts, length):
    """Return each text's word positions covered by a `length`-gram seen in an earlier text."""
    seen, positions = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        positions.append(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram in seen
                for n in range(length)
            }
        )
        seen.update(ngrams)
    return positions


def find_near_duplicate_word_positions(group, min_shared_hashes=0):
    """Return each edited copy's word positions covered by a near-duplicate passage.

    A passage is compared with the one at the same offset in each earlier copy. The two must
    also share their first and last shingle and at least `min_shared_hashes` of four MinHashes.
    """
    seen, positions = {}, []
    for words in group:
        tokens, _ = hash_shingles(pa.array([" ".join(words)]), 5)
        positions.append(set())
        for start in range(len(words) - 49):
            shingles = [tuple(words[n : n + 5]) for n in range(start, start + 46)]
            endpoints, shingles = (shingles[0], shingles[-1]), set(shingles)
            min_hashes = {
                mix64(tokens[start : start + 46] + seed).min() for seed in range(4)
            }
            if any(
                len(shingles & other) / len(shingles | other) >= 0.8
                and len(min_hashes & other_hashes) >= min_shared_hashes
                for other, other_hashes in seen.setdefault((start, endpoints), [])
            ):
                positions[-1].update(range(start, start + 50))
            seen[start, endpoints].append((shingles, min_hashes))
    return positions


def get_removed_word_positions(row):
    return {
        pos for span in row.removed for pos in range(span.first_word, span.end_word)
    }


def make_tile(texts):
    """Build one tile with each zero-padded token sequence as both a query and a candidate."""
    padded = [np.pad(np.array(text, np.uint32), MAX_DRIFT).tobytes() for text in texts]
    members = [
        {"doc_id": n, "seeks": is_query, "first": 0, "roots": [0, 0], "tokens": tokens}
        for n, tokens in enumerate(padded)
        for is_query in (False, True)
    ]
    return to_list_array(
        pa.RecordBatch.from_pylist(members).to_struct_array(), [0, len(members)]
    )


class UnprunedTiles(BucketTiles):
    """BucketTiles with similarity-bound pruning disabled."""

    def _may_match(self, unshared, repeats):
        return np.ones(unshared.shape, bool)


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 6)
)
def test_each_passage_maps_to_exactly_one_window_with_its_min_hash(texts, length):
    hashes = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets([len(t) for t in texts])
    windows = zip(*build_compact_windows(hashes, offsets, length))
    actual = [
        (pos, hashes[root])
        for root, first, end, _ in windows
        for pos in range(first, end)
    ]
    starts = [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - length + 1)
    ]
    assert sorted(actual) == [(pos, hashes[pos : pos + length].min()) for pos in starts]


def test_exact_duplicate_removal_matches_brute_force(spark, monkeypatch):
    """Texts are built from overlapping slices of a few sources, some of which are periodic."""
    monkeypatch.setattr(staging, "SIEVE_WORDS", 1)
    rng = random.Random(3)
    sources = [generate_words(n, 90) for n in range(4)] + [
        ["echo"] * 90,
        generate_words(9, 7) * 13,
    ]
    texts = []
    for doc_id in range(150):
        words = []
        for part in range(3):
            start = rng.randint(0, 40)
            words += rng.choice(sources)[
                start : start + rng.randint(5, 10 + doc_id // 3)
            ]
            words += generate_words(1000 * doc_id + part + 10, rng.randint(0, 12))
        texts.append(" ".join(words))
    texts += EDGE_CASE_TEXTS + EDGE_CASE_TEXTS

    config = PassageSearchConfig(min_words=20, threshold=1.0)
    results = index_by_doc_id(remove_repeated_passages(documents(spark, texts), config))
    for doc_id, expected in enumerate(find_duplicate_word_positions(texts, 20)):
        row, words = results[doc_id], words_of(texts[doc_id])
        removed = get_removed_word_positions(row)
        assert expected <= removed
        # A rotation of a periodic passage has the same shingle set, so it is also removed.
        assert {words[pos].decode() for pos in removed - expected} <= {
            *sources[5],
            "echo",
        }
        assert words_of(row.text) == [
            w for pos, w in enumerate(words) if pos not in removed
        ]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))


def test_removes_near_duplicates_and_keeps_short_and_original_text(spark):
    passage = generate_words(0, 200)
    variants = [
        passage,
        [word.upper() if word.isascii() else word for word in passage],
        changed(passage, [30, 100, 170], "edit"),
        passage[:100] + ["inserted"] + passage[100:],
        passage[:49],
        changed(passage, range(0, 200, 8), "rewrite"),
        generate_words(5, 60) * 2,
    ]
    texts = [
        f"before{n}\n {' '.join(words)} after{n}\t\tend{n}\n"
        for n, words in enumerate(variants)
    ]
    results = index_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    for n in (1, 2, 3):
        assert results[n].text == f"before{n}\n after{n}\t\tend{n}\n"
        assert [span.source_id for span in results[n].removed] == [0]
    for n in (0, 4, 5, 6):
        assert (results[n].text, results[n].removed) == (texts[n], [])


def test_recall_is_high_for_isolated_passages_at_threshold(spark):
    """Changing one word in the middle of a 50-word passage gives a Jaccard similarity of 41 / 51."""
    passages = [generate_words(n, 50) for n in range(500)]
    passages += [changed(words, [25], n) for n, words in enumerate(passages)]
    texts = [
        generate_words(1000 + n, 30) + words + generate_words(3000 + n, 30)
        for n, words in enumerate(passages)
    ]
    matched_ids = {
        row.doc_id
        for row in PassageSearchConfig().repeats(documents(spark, texts)).collect()
    }
    assert min(matched_ids) >= 500 and len(matched_ids) >= 0.95 * 500


def test_earlier_variant_does_not_mask_near_duplicate(spark):
    """Each group's third text has similarity 41 / 51 to the second but 36 / 56 to the first."""
    originals = [generate_words(n, 50) for n in range(500)]
    groups = [
        [changed(p, [10], n), p, changed(p, [35], n)] for n, p in enumerate(originals)
    ]
    results = index_by_doc_id(
        remove_repeated_passages(documents(spark, sum(groups, [])))
    )
    removed = [get_removed_word_positions(results[n]) for n in range(len(results))]
    assert sum(map(bool, removed[2::3])) >= 0.95 * 500
    for n, group in enumerate(groups):
        bounds = (
            find_near_duplicate_word_positions(group, 2),
            removed[3 * n :],
            find_near_duplicate_word_positions(group),
        )
        assert all(lower <= actual <= upper for lower, actual, upper in zip(*bounds))


def test_detects_chained_near_duplicates_regardless_of_tile_size(spark, monkeypatch):
    rng = random.Random(5)
    groups = [[generate_words(n, rng.randint(50, 120))] for n in range(40)]
    for group in groups:
        for edit_id in range(24):
            parent = rng.choice(group)
            group.append(changed(parent, [rng.randrange(len(parent))], edit_id))
        rng.shuffle(group)
    docs_df = documents(spark, sum(groups, []))
    results = index_by_doc_id(remove_repeated_passages(docs_df))
    removed = [get_removed_word_positions(results[n]) for n in range(len(results))]
    required, expected = (
        sum((find_near_duplicate_word_positions(g, n) for g in groups), [])
        for n in (2, 0)
    )
    assert sum(map(len, removed)) >= 0.97 * sum(map(len, expected))
    assert all(
        lower <= actual <= upper
        for lower, actual, upper in zip(required, removed, expected)
    )
    monkeypatch.setattr(passage_search, "TILE_MEMBERS", 3)
    assert index_by_doc_id(remove_repeated_passages(docs_df)) == results


@pytest.mark.parametrize("count", [20, 200])
def test_dissimilar_variants_at_text_boundaries_skip_pairwise_comparison(
    monkeypatch, count
):
    """Variants with six unique tokens have similarity 40 / 52; the last and fourth have 41 / 51."""
    variants = [
        [*range(1, 21), *range(100 * n, 100 * n + 6), *range(21, 41)]
        for n in range(1, count)
    ]
    variants.append(variants[3][:21] + [*range(50, 55)] + variants[3][26:])
    compare_spy = Mock(wraps=similar_passages)
    monkeypatch.setattr(passage_buckets, "similar_passages", compare_spy)
    assert list(BucketTiles(make_tile(variants), 46, 0.8).matches()) == [
        (count - 1, 3, 0, 1)
    ]
    assert compare_spy.call_count == 1


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 7), min_size=6, max_size=14), min_size=1, max_size=6
    ),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_pruning_preserves_matches_with_repetitive_texts_and_zero_tokens(
    texts, threshold
):
    search_args = (make_tile(texts), 6, threshold)
    assert list(BucketTiles(*search_args).matches()) == list(
        UnprunedTiles(*search_args).matches()
    )


def test_handles_edge_case_and_empty_tables(hostile, no_documents):
    rows = remove_repeated_passages(hostile).collect()
    assert sorted(row.doc_id for row in rows if row.n_removed_words) == [2, 2]
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == 7 and {row.size for row in rows} == {"mine"}
    assert (texts[2], texts[3], texts[4], texts[None]) == ("", None, "", texts[1])
    assert remove_repeated_passages(no_documents).count() == 0
