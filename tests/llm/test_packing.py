"""Test the subset-sum index against brute force, and packed sequences against `tokenizers`."""

import random
from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlight.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from leadlight.llm.packing_plan import (
    SubsetSumIndex,
    best_fit_decreasing,
    plan_sequences,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, sentences
from tests.support import make_dataframe, to_sorted_tuples

LENGTHS = st.lists(st.integers(1, 20), max_size=30)


def count_piece_lengths(patterns):
    return Counter(length for lengths, count in patterns for length in lengths * count)


@settings(database=None, deadline=None)
@given(LENGTHS, st.integers(0, 20), st.integers(0, 10))
def test_index_finds_smallest_complement_among_remaining_pieces(lengths, gap, num_used):
    index = SubsetSumIndex(Counter(lengths), 20)
    for length in lengths[:num_used]:
        index.add(length, -1)
    remaining = lengths[num_used:]
    complement = index.complement(gap)
    sizes = [
        n
        for n in range(4)
        if any(sum(subset) == gap for subset in combinations(remaining, n))
    ]
    if sizes:
        assert (sum(complement), len(complement)) == (gap, sizes[0]) and Counter(
            complement
        ) <= Counter(remaining)
    else:
        assert complement is None


@settings(database=None, deadline=None)
@given(LENGTHS)
def test_plans_include_each_piece_once_and_best_fit_matches_reference(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        if all(gap < length for gap in gaps):
            gaps.append(20)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    best_fit_plan = best_fit_decreasing(Counter(lengths), 20)
    assert sorted(
        20 - sum(pattern) for pattern, count in best_fit_plan for _ in range(count)
    ) == sorted(gaps)
    for plan in (best_fit_plan, plan_sequences(Counter(lengths), 20)):
        assert count_piece_lengths(plan) == Counter(lengths) and all(
            sum(pattern) <= 20 for pattern, _ in plan
        )


def test_exact_complements_outperform_best_fit_and_approach_lower_bound():
    assert sum(count for _, count in plan_sequences({4: 200, 3: 400}, 10)) == 200
    assert sum(count for _, count in best_fit_decreasing({4: 200, 3: 400}, 10)) == 234
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.5, 0.9)) % 2048 + 1 for _ in range(20_000)]
    num_sequences = sum(count for _, count in plan_sequences(Counter(lengths), 2048))
    assert num_sequences <= 1.002 * ceil(sum(lengths) / 2048)


def test_packed_sequences_preserve_document_token_ids(spark, byte_vocabulary):
    texts = (
        [sentences(generate_words(n, n)) for n in range(60)]
        + EDGE_CASE_TEXTS
        + ["same"] * 300
    )
    pieces_df = tokenize_and_split(documents(spark, texts), byte_vocabulary, 64)
    assigned_df = assign_pieces_to_sequences(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(assigned_df).collect()
    }
    unpacked_ids = [[] for _ in texts]
    for row in sorted(assigned_df.collect()):
        assert row.start == len(unpacked_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    reference = Tokenizer.from_file(byte_vocabulary)
    assert unpacked_ids == [
        [*reference.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked_ids))
    assert max(map(len, sequences.values())) == 64
    assert to_sorted_tuples(
        assign_pieces_to_sequences(pieces_df.repartition(5), 64)
    ) == to_sorted_tuples(assigned_df)


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_pieces_to_sequences(
            make_dataframe(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


def test_handles_edge_cases_and_empty_input(hostile, no_documents, byte_vocabulary):
    conflicting_columns = dict.fromkeys(
        ["rank", "each", "row", "offset"], F.lit("mine")
    )
    rows = assign_pieces_to_sequences(
        tokenize_and_split(hostile, byte_vocabulary).withColumns(conflicting_columns)
    ).collect()
    first_piece_counts = Counter(row.doc_id for row in rows if row.piece == 0)
    assert first_piece_counts == {1: 1, 2: 2, None: 1, 3: 1, 4: 1, 5: 1}
    assert [row.length for row in rows if row.doc_id in (3, 4)] == [1, 1]
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    assert (
        assign_pieces_to_sequences(
            tokenize_and_split(no_documents, byte_vocabulary)
        ).count()
        == 0
    )
