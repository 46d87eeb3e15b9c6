"""Test the toxicity and quality classifiers on held-out data and against reference formulas."""

import random
from itertools import combinations

import numpy as np
import pytest

from leadlight.llm.arrays import lengths_to_offsets
from leadlight.llm.quality_classifier import (
    FactorisationMachine,
    QualityModel,
    SparseRows,
)
from leadlight.llm.staging import StagingArea
from leadlight.llm.toxicity import ToxicityModel
from leadlight.llm.training import sample_labelled_documents
from tests.llm.corpora import index_by_doc_id, documents, generate_words, sentences
from tests.support import make_dataframe, to_sorted_tuples

# Synthetic placeholders for toxic words.
INSULTS = ["grobnik", "flarp", "wuzzock"]


def labels(spark, values):
    return make_dataframe(spark, "doc_id long, label int", enumerate(values))


@pytest.fixture(scope="module")
def toxic_corpus():
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_words(doc_id, rng.randint(20, 300))
        if doc_id % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(sentences(words))
    return texts


@pytest.fixture(scope="module")
def toxicity_model(spark, toxic_corpus):
    labels_df = labels(spark, [int(doc_id % 5 == 0) for doc_id in range(300)])
    return ToxicityModel.fit(documents(spark, toxic_corpus), labels_df)


def test_locates_toxic_sentences_from_document_labels(
    spark, toxic_corpus, toxicity_model
):
    long_text = sentences(generate_words(999, 5_000))
    texts = [*toxic_corpus[300:], f"{long_text} Zé, you FLARP! {long_text}", long_text]
    for doc_id, row in index_by_doc_id(
        toxicity_model.score(documents(spark, texts))
    ).items():
        flagged_sentences = [
            texts[doc_id][span.start : span.end] for span in row.offending
        ]
        assert (row.score >= 0.3) == (doc_id % 5 == 0) == (len(flagged_sentences) == 1)
        assert all(
            any(word in sentence.lower() for word in INSULTS)
            for sentence in flagged_sentences
        )
        assert doc_id != 100 or flagged_sentences == ["Zé, you FLARP"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    model = ToxicityModel(toxicity_model.vocabulary, toxicity_model.weights / 10, -2.0)
    [row] = model.score(
        documents(spark, ["A flarp. Fine 3.5 times?\nWuzzock"]), 0.0
    ).collect()
    assert row.n_sentences == len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in row.offending])
    )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.5, rng.normal(size=(9, 4)))
    rows = SparseRows(
        np.array([0, 3, 4, 8, 2]), rng.normal(size=5), lengths_to_offsets([4, 1])
    )
    for actual, positions in zip(model.log_odds(rows), ([0, 1, 2, 3], [4])):
        terms = [model.parameters[rows.index[i]] * rows.value[i] for i in positions]
        interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert actual == pytest.approx(
            0.5 + sum(term[0] for term in terms) + interaction_sum
        )


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), lengths_to_offsets([2] * 4)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, xor_labels, features=4, rank=4, steps=200)
    assert (model.log_odds(rows) * (2 * xor_labels - 1) > 2).all()


def test_quality_model_classifies_held_out_documents(spark):
    # Corrupt every fourth text to create low-quality examples.
    corruptions = [
        lambda w: "!! ".join(w).upper(),
        " | ".join,
        lambda w: " ".join(sorted(w[:9] * 20)),
    ]
    texts = [
        (sentences if n % 4 else corruptions[n % 3])(generate_words(n, 30 + n % 170))
        for n in range(400)
    ]
    corpus_df = documents(spark, texts).selectExpr(
        "*", "length(text) AS size", "'web' AS kind"
    )
    labels_df = labels(spark, [int(n % 4 > 0) for n in range(300)])
    scores = index_by_doc_id(
        QualityModel.fit(corpus_df, labels_df, ["size", "kind"]).score(corpus_df)
    )
    assert all((scores[n].score >= 0.7) == (n % 4 > 0) for n in range(300, 400))


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    corpus_df = documents(
        spark, [f"text {n:05}" for n in range(100)] + ["same text!"] * 100
    )
    labels_df = labels(spark, [None, 7] + [n % 2 for n in range(198)])
    with StagingArea(spark) as staging_area:
        assert (
            sample_labelled_documents(
                corpus_df, labels_df, staging_area, 500, 10_000
            ).count()
            == 99
        )
        assert (
            sample_labelled_documents(
                corpus_df, labels_df, staging_area, 20, 10_000
            ).count()
            <= 20
        )
        repartitioned_dfs = corpus_df.repartition(2), corpus_df.repartition(5)
        first_df, second_df = (
            sample_labelled_documents(df, labels_df, staging_area, 50, 75)
            for df in repartitioned_dfs
        )
        assert first_df.count() == 7 and to_sorted_tuples(first_df) == to_sorted_tuples(
            second_df
        )


@pytest.mark.parametrize("values", [[0, 1, 1, 1, None, 0], [1] * 6, []])
def test_handles_edge_cases_and_empty_input(spark, hostile, no_documents, values):
    labels_df = labels(spark, values)
    for model in (
        ToxicityModel.fit(hostile, labels_df),
        QualityModel.fit(hostile, labels_df, ["n_chars"]),
    ):
        rows = model.score(hostile).collect()
        assert len(rows) == 7 and all(0 <= row.score <= 1 for row in rows)
        assert model.score(no_documents).count() == 0
