"""A quality classifier: a factorisation machine over word, structure and metadata features.

Every feature has a weight and a latent vector, and two features interact through the inner product
of their vectors (Rendle, 2010). A word can therefore contribute differently in short and long
texts, without a parameter for each pair. The sum over all pairs is half the difference between the
squared sum and the sum of squares, which takes one pass over a document's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leadlight.llm.arrays import (
    Batches,
    flatten_bytes,
    flatten_list,
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    slice_batches,
)
from leadlight.llm.staging import StagingArea, select_text_columns
from leadlight.llm.training import (
    collect_in_sample_order,
    sample_labelled_documents,
    sigmoid,
)
from leadlight.llm.words import split_words

NUM_HASHED_FEATURES = 1 << 18
# Byte classes whose frequency per word describes a text's structure.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>=_~^@\\/{}[]",
    b"!?",
    b".",
    b",;:",
    b"\n",
)
# One feature per byte class, plus text length, word length, distinct words and consecutive repeats.
NUM_STRUCTURE_FEATURES = len(BYTE_CLASSES) + 4
_CLASS_OF_BYTE = np.array(
    [
        next((n + 1 for n, chars in enumerate(BYTE_CLASSES) if byte in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)


class SparseRows(NamedTuple):
    """CSR matrix whose row `i` starts at `offsets[i]` in `index` and `value`. No row is empty."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        positions = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.index[positions], self.value[positions], lengths_to_offsets(lengths)
        )


@dataclass
class FactorisationMachine:
    """Factorisation machine. Each row of `parameters` is a feature's weight and latent vector."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, features: int, rank: int, steps: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad on mini-batches of 64 rows, using a fixed seed."""
        rng = np.random.default_rng(0)
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = cls(float(prior), np.zeros((features, 1 + rank), np.float32))
        if len(np.unique(labels)) < 2:
            return model
        model.parameters[:, 1:] = rng.normal(0, 0.01, (features, rank))
        grad_sq_sum = np.full_like(model.parameters, 1e-3)
        for _ in range(steps):
            indices = rng.integers(len(labels), size=64)
            batch = rows.take(indices)
            log_odds, terms, sums = model._forward(batch)
            error = (sigmoid(log_odds) - labels[indices]) / len(indices)
            row = parent_row_indices(batch.offsets)
            partials = sums[row] - terms
            partials[:, 0] = 1
            partials *= (error[row] * batch.value)[:, None]
            feature_idx, inverse = np.unique(batch.index, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, partial) for partial in partials.T]
            )
            grad_sq_sum[feature_idx] += gradient**2
            model.parameters[feature_idx] -= (
                0.3 * gradient / np.sqrt(grad_sq_sum[feature_idx])
            )
            model.bias -= 0.3 * float(error.sum())
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log-odds: the sum of the bias, linear terms and pairwise interactions."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.index, axis=0) * rows.value[:, None]
        sums = np.add.reduceat(terms, rows.offsets[:-1], dtype=np.float64)
        squares = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        squares = np.add.reduceat(squares, rows.offsets[:-1], dtype=np.float64)
        return (
            self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2,
            terms,
            sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the `metadata` columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        *,
        max_documents: int = 20_000,
        max_bytes: int = 32 << 20,
        rank: int = 8,
        steps: int = 300,
    ) -> "QualityModel":
        """Train on `labels` (`doc_id`, `label`), sampling up to `max_documents` and `max_bytes`.

        If the sample is missing either class, every text scores the smoothed positive rate.
        """

        def extract_features(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                index, value, offsets = extract_document_features(batch)
                columns = {
                    "index": to_list_array(index, offsets),
                    "value": to_list_array(value, offsets),
                }
                yield pa.record_batch(
                    {"draw": batch["draw"], "label": batch["label"], **columns}
                )

        with StagingArea(documents.sparkSession) as staging:
            inputs = _prepare_inputs(documents, metadata)
            sample = sample_labelled_documents(
                inputs, labels, staging, max_documents, max_bytes
            )
            schema = "draw long, label int, index array<int>, value array<float>"
            table = collect_in_sample_order(
                sample.mapInArrow(extract_features, schema), staging
            )
        index, offsets = flatten_list(table["index"])
        rows = SparseRows(
            index.to_numpy(), table["value"].flatten().to_numpy(), offsets
        )
        n_features = NUM_STRUCTURE_FEATURES + NUM_HASHED_FEATURES
        model = FactorisationMachine.fit(
            rows, table["label"].to_numpy(), n_features, rank, steps
        )
        return cls(model, metadata)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and its predicted probability of label 1 as `score`.

        Null text is scored as empty text, and null metadata is its own category. Duplicate rows
        and rows with a null `doc_id` are scored like any other. Extra columns are ignored.
        """
        # The broadcast size depends only on the number of hashed features and the rank.
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            vars(self.machine)
        )

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                log_odds = FactorisationMachine(**broadcast_model.value).log_odds(
                    extract_document_features(batch)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(log_odds)}
                )

        return _prepare_inputs(documents, self.metadata).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def extract_document_features(batch: pa.RecordBatch) -> SparseRows:
    """Extract structure statistics, hashed `metadata` and hashed words for each `text`.

    A word's value is the square root of its relative frequency, so all texts have the same norm.
    """
    words = split_words(batch["text"])
    n_docs = len(batch)
    hashes = words.hashes()
    doc_idx = parent_row_indices(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    keys = doc_idx * NUM_HASHED_FEATURES + (hashes % NUM_HASHED_FEATURES).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    word_rows, word_features = np.divmod(keys, NUM_HASHED_FEATURES)

    byte_class = _CLASS_OF_BYTE[words.data]
    positions = np.flatnonzero(byte_class)
    bounds = flatten_bytes(batch["text"])[1]
    class_ids = range(1, len(BYTE_CLASSES) + 1)
    structure_counts = [
        np.diff(np.searchsorted(positions[byte_class[positions] == c], bounds))
        for c in class_ids
    ]
    repeat_rows = doc_idx[1:][
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    structure_counts += [
        np.bincount(rows, minlength=n_docs) for rows in (word_rows, repeat_rows)
    ]
    statistics = np.column_stack(
        [
            *(np.log1p(4 * count / n_words) for count in structure_counts),
            np.log(n_words) / 8,
            np.log1p(np.diff(bounds) / n_words) / 2,
        ]
    )

    metadata, offsets = flatten_list(batch["metadata"])
    row = np.concatenate(
        [
            np.arange(n_docs).repeat(NUM_STRUCTURE_FEATURES),
            parent_row_indices(offsets),
            word_rows,
        ]
    )
    hashed = (
        np.concatenate([metadata.to_numpy() % NUM_HASHED_FEATURES, word_features])
        + NUM_STRUCTURE_FEATURES
    )
    index = np.concatenate(
        [np.tile(np.arange(NUM_STRUCTURE_FEATURES), n_docs), hashed], dtype=np.int32
    )
    values = [
        statistics.ravel(),
        np.full(len(metadata), 0.25),
        np.sqrt(counts / n_words[word_rows]),
    ]
    order = np.argsort(row, kind="stable")
    value = np.concatenate(values, dtype=np.float32)
    return SparseRows(index[order], value[order], lengths_to_offsets(np.bincount(row)))


def _prepare_inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select the texts with one hash per metadata column. Numbers are first bucketed by log2."""

    def to_category(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return F.signum(name) * F.ceil(
                F.log2(F.abs(F.col(name).cast("double")) + 1)
            )
        return F.col(name)

    hashes = F.array(*(F.xxhash64(F.lit(name), to_category(name)) for name in metadata))
    return select_text_columns(documents, hashes.cast("array<long>").alias("metadata"))
