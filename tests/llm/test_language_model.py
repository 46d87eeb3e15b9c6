"""Test the interpolated n-gram language model against in-memory reference counts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlight.llm import ngram_counts
from leadlight.llm.language_model import (
    COUNT_BUCKETS,
    fit_mixture_weights,
    score_with_interpolation,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_words,
    words_of,
)


def get_context_ngrams(text):
    tokens = ["start", "start", *words_of(text), "end"]
    return [tuple(tokens[end - 3 : end]) for end in range(3, len(tokens) + 1)]


def generate_markov_text(seed):
    """Generate text in which each word has two possible successors, so context is predictive."""
    rng, vocabulary, state = (
        random.Random(seed),
        sorted(set(generate_words(0, 80))),
        seed,
    )
    word_ids = (
        state := (7 * state + rng.randint(1, 2)) % len(vocabulary) for _ in range(40)
    )
    return " ".join(vocabulary[word_id] for word_id in word_ids)


def test_scores_match_reference_interpolation(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 3_000)
    monkeypatch.setattr(ngram_counts, "SPARE_BITS", 30)
    texts = (
        [generate_markov_text(seed) for seed in range(300)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[::-1]
    )
    texts[10] = " ".join(sorted(texts[0].split()))
    scores_df, weights = score_with_interpolation(
        documents(spark, texts), F.col("doc_id") % 10 != 0
    )

    train_ngrams = [
        ngram
        for n, text in enumerate(texts)
        if n % 10
        for ngram in get_context_ngrams(text)
    ]
    counts = Counter(ngram[start:] for ngram in train_ngrams for start in range(3))
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(3)
    )
    vocabulary = {ngram[-1] for ngram in train_ngrams} | {"unknown"}

    def compute_probability(ngram):
        suffixes = [
            ngram[start:] for start in (2, 1, 0) if context_counts[ngram[start:-1]]
        ]
        bucket = (
            len(suffixes) * COUNT_BUCKETS
            + context_counts[suffixes[-1][:-1]].bit_length()
        )
        estimates = [
            1 / len(vocabulary),
            *(counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes),
        ]
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )

    actual = index_by_doc_id(scores_df)
    for n, text in enumerate(texts):
        unigram_counts = [counts[ngram[2:]] for ngram in get_context_ngrams(text)]
        base_score = sum(
            log10((c + 0.1) / (len(train_ngrams) + 0.1 * len(vocabulary)))
            for c in unigram_counts
        )
        score = sum(
            log10(compute_probability(ngram)) for ngram in get_context_ngrams(text)
        )
        assert actual[n][:5] == (
            n,
            n % 10 == 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            len(train_ngrams),
        )
        assert actual[n][5:] == pytest.approx((base_score, score))
    for context in [
        train_ngrams[0][:2],
        train_ngrams[5][:2],
        ("never", train_ngrams[5][1]),
        ("never", "seen"),
    ]:
        assert sum(
            compute_probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)
    assert (
        actual[0].score > actual[0].base_score / 3
        and actual[10].score < actual[10].base_score
    )


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    estimates = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    ).T
    mixtures = {
        2 * COUNT_BUCKETS + 1: [0.6, 0.3, 0.1],
        2 * COUNT_BUCKETS + 9: [0.1, 0.1, 0.8],
    }
    token_counts = np.concatenate(
        [1e6 * estimates @ mixture for mixture in mixtures.values()]
    )
    weights = fit_mixture_weights(
        np.repeat(list(mixtures), 4), token_counts, np.tile(estimates, (2, 1))
    )
    assert weights[list(mixtures)] == pytest.approx(
        np.array(list(mixtures.values())), abs=1e-3
    )
    assert (
        weights.sum(1) == pytest.approx(1) and not weights[: 2 * COUNT_BUCKETS, 2].any()
    )


def test_handles_edge_cases_and_empty_input(hostile, no_documents):
    rows = score_with_interpolation(hostile, F.col("doc_id") < 5).scores.collect()
    assert len(rows) == 7 and {row.train_tokens for row in rows} == {3 * 81 + 2}
    assert {row.doc_id for row in rows if row.held_out} == {None, 5}
    assert all(-np.inf < row.score < 0 for row in rows)
    untrained_scores = score_with_interpolation(hostile, F.lit(False)).scores.collect()
    assert {(row.n_known, row.base_score, row.score) for row in untrained_scores} == {
        (0, 0, 0)
    }
    assert score_with_interpolation(no_documents, F.lit(True)).scores.count() == 0
