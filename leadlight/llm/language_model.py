"""Scoring with an n-gram language model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform distribution with the maximum-likelihood estimates of every
order. The mixture weights depend on a bucket, defined by the longest context seen in training
and the binary logarithm of its count. The weights are learned by expectation-maximisation on a
tenth of the training documents, which are excluded from the counts during tuning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.llm.arrays import GOLDEN_GAMMA, parent_row_indices
from leadlight.llm.ngram_counts import (
    TokenBlock,
    Fold,
    count_ngrams,
    key_bits_for,
    build_token_blocks,
)
from leadlight.llm.staging import StagingArea, select_text_columns
from leadlight.runtime import materialize

# One in this many training documents goes to the deleted fold for weight tuning.
HOLDOUT_MODULUS = 10
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Prior strength, in tokens, that shrinks a bucket's weights towards those of its n-gram order.
PRIOR_TOKENS = 4.0
# Buckets per context length: one for each bit of a count.
COUNT_BUCKETS = 64
_TOKEN_BATCH_SIZE = 1 << 17


class ScoringResult(NamedTuple):
    """Document scores and the learned weights per bucket (uniform first, then each order)."""

    scores: DataFrame
    weights: np.ndarray


def score_with_interpolation(
    documents: DataFrame, is_training: Column, order: int = 3
) -> ScoringResult:
    """Fit the model on the rows where `is_training` is true, and score all rows.

    Tokens are words with A to Z lower-cased, plus an end token, so a null or blank text has one.
    Each row gets `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, and the log10
    probability of its text as `score`; `base_score` is that of an additively smoothed unigram
    model. Out-of-vocabulary words share one entry in the uniform distribution. Duplicate rows are
    counted separately, a null `is_training` is treated as false, and other columns are ignored.
    Without training text, every score is 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    in_deleted_fold = F.pmod(F.xxhash64("doc_id"), F.lit(HOLDOUT_MODULUS)) == 0
    training_fold = F.when(in_deleted_fold, Fold.DELETED.value).otherwise(
        Fold.RETAINED.value
    )
    fold = (
        F.when(is_training, training_fold).otherwise(Fold.HELD_OUT.value).alias("fold")
    )

    with StagingArea(documents.sparkSession) as staging:
        blocks = staging.table(build_token_blocks(select_text_columns(documents, fold)))
        tokens_by_fold = dict(blocks.groupBy("fold").sum("n_tokens").collect())
        total_tokens = sum(tokens_by_fold.values())
        # Run one job per order, so that only one order's n-grams are on disk at a time.
        counts_by_order = [
            staging.table(count_ngrams(blocks, n + 1, total_tokens))
            for n in range(order)
        ]
        ngram_counts = reduce(DataFrame.union, counts_by_order)
        vocab_size, retained_vocab_size = (
            counts_by_order[0].agg(F.sum("types"), F.sum("retained_types")).first()
        )

        def apply_per_block(
            condition: Column, func: Callable, schema: str
        ) -> DataFrame:
            grouped_blocks, grouped_counts = (
                df.filter(condition).groupBy("block") for df in (blocks, ngram_counts)
            )
            return grouped_blocks.cogroup(grouped_counts).applyInArrow(
                lambda row, shard_counts: func(TokenBlock(row), shard_counts), schema
            )

        key_bits = key_bits_for(total_tokens)
        train_tokens = total_tokens - tokens_by_fold.get(Fold.HELD_OUT, 0)
        tuning_model = _NgramCounts(
            "retained",
            tokens_by_fold.get(Fold.RETAINED, 0),
            retained_vocab_size or 0,
            order,
            key_bits,
        )
        sum_columns = ["tokens", *(f"p{n}" for n in range(order + 1))]
        schema = f"bucket long, cell long, {', '.join(f'{name} double' for name in sum_columns)}"
        cells = apply_per_block(
            F.col("fold") == Fold.DELETED.value, tuning_model.held_out_cells, schema
        )
        cell_totals = (
            cells.groupBy("bucket", "cell").sum(*sum_columns).drop("cell").toArrow()
        )
        bucket, token_counts, *estimate_sums = (
            column.to_numpy() for column in cell_totals.columns
        )
        weights = fit_mixture_weights(
            bucket, token_counts, np.column_stack(estimate_sums) / token_counts[:, None]
        )

        final_model = _NgramCounts(
            "totals", train_tokens, vocab_size or 0, order, key_bits
        )
        scores = apply_per_block(
            F.lit(True),
            lambda block, shard_counts: final_model.score(block, shard_counts, weights),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        return ScoringResult(materialize(scores), weights)


def fit_mixture_weights(
    bucket: np.ndarray, token_counts: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit each bucket's mixture weights from held-out token counts and component `estimates`.

    Components with an unseen context get zero weight, so every mixture is a valid distribution.
    """
    component_mask = np.tri(estimates.shape[1])
    uniform_prior = component_mask / component_mask.sum(1)[:, None]
    order_weights = _run_expectation_maximisation(
        bucket // COUNT_BUCKETS, token_counts, estimates, uniform_prior
    )
    return _run_expectation_maximisation(
        bucket, token_counts, estimates, order_weights.repeat(COUNT_BUCKETS, axis=0)
    )


def _run_expectation_maximisation(
    group: np.ndarray,
    token_counts: np.ndarray,
    estimates: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit per-group weights by repeatedly computing expected component counts and renormalising."""
    weights = prior
    for _ in range(500):
        responsibilities = weights[group] * estimates
        responsibilities *= (token_counts / responsibilities.sum(1))[:, None]
        expected_counts = np.column_stack(
            [np.bincount(group, column, len(prior)) for column in responsibilities.T]
        )
        expected_counts = expected_counts + PRIOR_TOKENS * prior
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(1)[:, None]
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class _NgramCounts:
    """An n-gram model over one count `column`, with its corpus's `tokens` and `types` totals."""

    column: str
    tokens: int
    types: int
    order: int
    key_bits: int

    def held_out_cells(self, block: TokenBlock, shard_counts: pa.Table) -> pa.Table:
        """Count tokens and sum estimates, grouped by bucket and each estimate's binary exponent.

        This bounds the input size of expectation-maximisation, however much text is held out.
        """
        partial_aggregates = []
        for _, _, bucket, estimates in self._estimates(block, shard_counts):
            cell = bucket.view(np.uint64)
            for estimate in estimates:
                cell = cell * GOLDEN_GAMMA + (estimate.view(np.uint64) >> 52)
            estimate_columns = {
                f"p{n}": estimate for n, estimate in enumerate(estimates)
            }
            keys = {"bucket": bucket, "cell": cell.view(np.int64)}
            rows = pa.table({**keys, "tokens": np.ones(len(cell)), **estimate_columns})
            aggregations = [(name, "sum") for name in ("tokens", *estimate_columns)]
            aggregated = rows.group_by(list(keys), use_threads=False).aggregate(
                aggregations
            )
            partial_aggregates.append(aggregated.rename_columns(rows.column_names))
        return pa.concat_tables(partial_aggregates)

    def score(
        self, block: TokenBlock, shard_counts: pa.Table, weights: np.ndarray
    ) -> pa.Table:
        """Sum the token log probabilities of each text."""
        n_texts = len(block.doc_ids)
        text_idx = parent_row_indices(block.offsets)
        sums = np.zeros((3, n_texts))
        for batch_slice, count, bucket, estimates in self._estimates(
            block, shard_counts
        ):
            base_prob = (count + BASE_SMOOTHING) / (
                self.tokens + BASE_SMOOTHING * (self.types + 1)
            )
            mixture_prob = sum(
                weight[bucket] * estimate
                for weight, estimate in zip(weights.T, estimates)
            )
            for total, values in zip(
                sums, (count > 0, np.log10(base_prob), np.log10(mixture_prob))
            ):
                total += np.bincount(text_idx[batch_slice], values, n_texts)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(n_texts, block.fold == Fold.HELD_OUT),
                "n_tokens": np.diff(block.offsets),
                "n_known": sums[0].astype(np.int64),
                "train_tokens": np.full(n_texts, self.tokens),
                "base_score": sums[1],
                "score": sums[2],
            }
        )

    def _estimates(
        self, block: TokenBlock, shard_counts: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield the slice, unigram counts, buckets and estimates for each batch of tokens."""
        counts = block.counts(shard_counts, self.column, self.order, self.key_bits)
        # Start and end tokens have the same count, and a block's last token is an end token.
        start_count = counts[0][-1]
        context_counts = [np.broadcast_to(self.tokens, len(block.tokens))]
        context_counts += [
            block.before(lower_order_counts, start_count)
            for lower_order_counts in counts[:-1]
        ]
        for offset in range(0, len(block.tokens), _TOKEN_BATCH_SIZE):
            batch_slice = slice(offset, offset + _TOKEN_BATCH_SIZE)
            bucket = np.zeros(len(counts[0][batch_slice]), np.int64)
            estimates = [np.full(len(bucket), 1 / (self.types + 1))]
            for n, (count, context_count) in enumerate(zip(counts, context_counts), 1):
                denominator = context_count[batch_slice]
                estimates.append(
                    np.minimum(count[batch_slice], denominator)
                    / np.maximum(denominator, 1)
                )
                bucket = np.where(
                    denominator > 0,
                    n * COUNT_BUCKETS + np.frexp(denominator)[1],
                    bucket,
                )
            yield batch_slice, counts[0][batch_slice], bucket, estimates
