"""Test the array and word helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm.arrays import (
    lengths_to_offsets,
    pack_varints,
    slice_batches,
    unpack_varints,
)
from leadlight.llm.words import split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("aAbZé\0 \n\x0b\u00a0", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(0, 2))
def test_word_hashes_match_iff_words_are_equal(texts, slice_start):
    actual = split_words(pa.array(texts, pa.string())[slice_start:])
    expected = [words_of(text) for text in texts[slice_start:]]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), max_size=5))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    actual_values, actual_offsets = unpack_varints(pack_varints(values, offsets))
    assert (actual_values.tolist(), actual_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_slice_batches_preserves_rows():
    texts = ["aaaa", None, "b" * 50, "", "cc", "ddd"]
    batch = pa.record_batch({"text": texts})
    parts = [
        part["text"].to_pylist() for part in slice_batches([batch[:0], batch], size=10)
    ]
    assert len(parts) > 1 and sum(parts, []) == texts
