"""A toxicity classifier that trains on document labels and identifies the toxic sentences.

It uses multiple-instance learning: a logistic model scores each sentence, and the scores are
combined with a noisy-or, so a document is toxic unless all its sentences are clean. One insult in
a long text is therefore enough, and training infers which sentences explain a label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.arrays import (
    Batches,
    flatten_bytes,
    flatten_list,
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    run_start_mask,
    slice_batches,
)
from leadlight.llm.staging import StagingArea, select_text_columns
from leadlight.llm.training import (
    collect_in_sample_order,
    sample_labelled_documents,
    sigmoid,
)
from leadlight.llm.words import (
    hash_spans,
    is_space,
    to_ascii_lowercase,
    mask_to_word_spans,
)

# Word prefixes of these byte lengths are features alongside whole words, to cover unseen inflections.
STEM_BYTES = (4, 5, 6, 7)
# A sentence's prior odds decay with this power of the document's sentence count. Long documents
# are only slightly more likely to be toxic, so each of their sentences needs a lower prior.
LENGTH_EXPONENT = 0.7
# Feature selection settings: the cap on sentences counted per document and feature, the minimum
# log-likelihood ratio, and the minimum ratio of a feature's frequency in toxic versus clean text.
SENTENCES_PER_DOCUMENT = 3
MIN_EVIDENCE = 5.0
MIN_ODDS = 3

_SCORES_SCHEMA = (
    "doc_id long, score double, n_sentences long, "
    "offending array<struct<start: long, end: long, score: double>>"
)


class Sentences(NamedTuple):
    """The sentences of a batch as byte spans grouped by `offsets`, and their hashed features."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at line breaks, and at ".", "!" or "?" before whitespace."""
        data, text_offsets = flatten_bytes(texts)
        data = to_ascii_lowercase(data)
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        words = mask_to_word_spans(in_word, data, text_offsets)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        breaks = np.flatnonzero(
            (data == ord("\n")) | (is_terminator & np.roll(is_space(data), -1))
        )
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[np.searchsorted(words.starts, breaks)] = is_boundary[
            words.offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        sentence_idx = np.cumsum(is_boundary[:-1]) - 1

        features = [hash_spans(data, words.starts, words.ends)]
        feature_sentences = [sentence_idx]
        for size in STEM_BYTES:
            word_idx = np.flatnonzero(words.ends - words.starts >= size)
            features.append(
                ~hash_spans(data, words.starts[word_idx], words.starts[word_idx] + size)
            )
            feature_sentences.append(sentence_idx[word_idx])
        return cls(
            words.starts[boundaries[:-1]],
            words.ends[boundaries[1:] - 1],
            np.searchsorted(boundaries, words.offsets),
            np.concatenate(features).view(np.int64),
            np.concatenate(feature_sentences),
        )

    def cells(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, `vocabulary` index) pairs."""
        vocab_idx = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        pairs = np.sort(
            (self.feature_sentence[vocab_idx >= 0] << 32) | vocab_idx[vocab_idx >= 0]
        )
        pairs = pairs[run_start_mask(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """Models a sentence's log-odds as a prior plus the `weights` of its `vocabulary` features."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 30_000,
        max_bytes: int = 64 << 20,
        max_features: int = 20_000,
        penalty: float = 30.0,
    ) -> "ToxicityModel":
        """Fit to `labels` (`doc_id`, `label`) on a sample capped by document count and bytes.

        Spark selects the `max_features` features most associated with toxic documents, and only
        their occurrences are collected. Each weight's L2 penalty is `penalty` over its squared
        log-likelihood ratio, which shrinks spurious features. If no feature is selected, scores
        follow the base rate of toxic labels.
        """
        with StagingArea(documents.sparkSession) as staging:
            sample = sample_labelled_documents(
                select_text_columns(documents),
                labels,
                staging,
                max_documents,
                max_bytes,
            )
            vocabulary, evidence = _select_features(sample, max_features)
            bags = collect_in_sample_order(
                _build_sentence_bags(sample, vocabulary), staging
            )
        weights, bias = _fit_noisy_or(bags, penalty / evidence**2)
        return cls(vocabulary[weights > 0], weights[weights > 0], bias)

    def score(self, documents: DataFrame, sentence_cutoff: float = 0.3) -> DataFrame:
        """Return `doc_id`, `score`, `n_sentences` and `offending` for each row.

        `offending` lists the sentences scoring at least `sentence_cutoff`, each with its `score`
        and the `start` and `end` of its words as zero-based character offsets. Null texts and texts
        without words score 0. Duplicate rows and rows with a null `doc_id` are scored as usual,
        and extra columns are ignored.
        """

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sentences = Sentences.of(batch["text"])
                sentence_idx, feature_idx = sentences.cells(self.vocabulary)
                doc_idx = parent_row_indices(sentences.offsets)
                prior = self.bias + _length_penalty(np.diff(sentences.offsets))
                log_odds = prior[doc_idx] + np.bincount(
                    sentence_idx, self.weights[feature_idx], len(doc_idx)
                )
                hazard = np.bincount(doc_idx, np.logaddexp(0, log_odds), len(batch))

                probs = sigmoid(log_odds)
                flagged_idx = np.flatnonzero(probs >= sentence_cutoff)
                data, text_offsets = flatten_bytes(batch["text"])
                char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
                doc_starts = char_offsets[text_offsets[doc_idx[flagged_idx]]]
                span_bounds = [
                    char_offsets[pos[flagged_idx]] - doc_starts
                    for pos in (sentences.starts, sentences.ends)
                ]
                fields = ["start", "end", "score"]
                spans = pa.StructArray.from_arrays(
                    [*span_bounds, probs[flagged_idx]], fields
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.abs(np.expm1(-hazard)),
                        "n_sentences": np.diff(sentences.offsets),
                        "offending": to_list_array(
                            spans, np.searchsorted(flagged_idx, sentences.offsets)
                        ),
                    }
                )

        return select_text_columns(documents).mapInArrow(score_batches, _SCORES_SCHEMA)


def _length_penalty(sentence_counts: np.ndarray) -> np.ndarray:
    return -LENGTH_EXPONENT * np.log(np.maximum(sentence_counts, 1))


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features seen in two or more toxic documents, with their log-likelihood ratios."""

    def count_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sentences = Sentences.of(batch["text"])
            batch_vocabulary = pc.unique(sentences.features).to_numpy()
            sentence_idx, feature_idx = sentences.cells(batch_vocabulary)
            pairs = (
                parent_row_indices(sentences.offsets)[sentence_idx] << 32
            ) | feature_idx
            pairs, counts = np.unique(pairs, return_counts=True)
            feature_idx, label = (
                pairs & 0xFFFFFFFF,
                batch["label"].to_numpy()[pairs >> 32],
            )
            counts = np.minimum(counts, SENTENCES_PER_DOCUMENT)
            stats = {
                "documents": label,
                "toxic": counts * label,
                "clean": counts * (1 - label),
            }
            sums = {
                name: np.bincount(feature_idx, values).astype(int)
                for name, values in stats.items()
            }
            yield pa.record_batch({"feature": batch_vocabulary, **sums})

    # Long documents contain more features, so the toxic base rate is weighted by text length.
    text_bytes = F.octet_length("text")
    base_rate = (
        sample.agg(
            F.sum(text_bytes * F.col("label")) / (F.sum(text_bytes) + 1)
        ).first()[0]
        or 0.5
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_term = F.when(
        clean > 0, clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    selected = (
        sample.select("text", "label")
        .mapInArrow(
            count_features, "feature long, documents long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("documents", "toxic", "clean")))
        .filter(
            (F.col("documents") >= 2)
            & (toxic * (1 - base_rate) > MIN_ODDS * clean * base_rate)
        )
        .select(
            "feature",
            (toxic * F.log(toxic_rate / base_rate) + clean_term).alias("evidence"),
        )
        .filter(F.col("evidence") > MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _build_sentence_bags(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each sampled document's sentence count and (sentence, feature) index pairs."""

    def featurize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sentences = Sentences.of(batch["text"])
            sentence_idx, feature_idx = sentences.cells(vocabulary)
            offsets = np.searchsorted(sentence_idx, sentences.offsets)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "size": np.diff(sentences.offsets),
                    "sentence": to_list_array(sentence_idx.astype(np.int32), offsets),
                    "feature": to_list_array(feature_idx.astype(np.int32), offsets),
                }
            )

    schema = "draw long, label int, size long, sentence array<int>, feature array<int>"
    return sample.mapInArrow(featurize, schema)


def _fit_noisy_or(
    bags: dict[str, pa.Array], l2_penalty: np.ndarray, num_iterations: int = 200
) -> tuple[np.ndarray, float]:
    """Maximise the labels' likelihood under the noisy-or, with non-negative weights.

    A document's hazard is the sum of softplus(log-odds) over its sentences, and it is clean with
    probability exp(-hazard). Its featureless sentences all score the same, so only their count matters.
    """
    is_toxic = bags["label"].to_numpy() == 1
    sentence_idx, offsets = flatten_list(bags["sentence"])
    feature_idx = bags["feature"].flatten().to_numpy()
    pair_bag_idx = parent_row_indices(offsets)
    is_sentence_start = run_start_mask(pair_bag_idx, sentence_idx.to_numpy())
    sentence_idx, bag_idx = (
        np.cumsum(is_sentence_start) - 1,
        pair_bag_idx[is_sentence_start],
    )
    bag_sizes = bags["size"].to_numpy()
    num_featureless = bag_sizes - np.bincount(bag_idx, minlength=len(bag_sizes))

    def sum_by_feature(sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(feature_idx, sentence_values[sentence_idx], len(l2_penalty))

    weights, bias = np.zeros(len(l2_penalty)), -6.0
    for _ in range(num_iterations if len(bag_sizes) else 0):
        prior = bias + _length_penalty(bag_sizes)
        log_odds = prior[bag_idx] + np.bincount(
            sentence_idx, weights[feature_idx], len(bag_idx)
        )
        hazard = num_featureless * np.logaddexp(0, prior)
        hazard += np.bincount(bag_idx, np.logaddexp(0, log_odds), len(bag_sizes))
        probs = sigmoid(log_odds)
        expected_counts = num_featureless * sigmoid(prior) + np.bincount(
            bag_idx, probs, len(bag_sizes)
        )
        # The gradient has a positive term from toxic documents, largest where no sentence explains
        # the label yet, and a negative term from clean ones. Each update follows their log ratio.
        bag_weights = is_toxic * (1 / np.maximum(-np.expm1(-hazard), 1e-12) - 1)
        positive_grad = sum_by_feature(probs * bag_weights[bag_idx]) + 1e-12
        negative_grad = sum_by_feature(probs * ~is_toxic[bag_idx]) + l2_penalty * (
            weights + 0.01
        )
        weights = np.maximum(
            weights + 0.1 * np.log(positive_grad / negative_grad).clip(-2, 2), 0
        )
        bias += 0.2 * np.log(
            (expected_counts @ bag_weights + 0.5) / (expected_counts @ ~is_toxic + 0.5)
        )
    return weights, float(bias)
