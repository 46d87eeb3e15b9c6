"""Test piecewise and chunked BPE encoding against the `tokenizers` library on full texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadlight.llm.arrays import flatten_bytes
from leadlight.llm.chunked_bpe import decode_documents, encode_documents
from leadlight.llm.chunking import Chunks, merge_chunk_ids
from leadlight.llm.tokenizer import TaskDecoder, TaskTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_words,
    sentences,
)

# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c.,'-7é\u0301\u00a0\u2003\u0085Σİ😀漢",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "The",
        "ing",
        "e",
        "s",
        "123",
        "<|endoftext|>",
        "<|",
        "|>",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
)


@pytest.fixture(scope="module", params=["byte", "word", "prefix space"])
def definition(request, byte_vocabulary, word_vocabulary):
    text = Path(
        word_vocabulary if request.param == "word" else byte_vocabulary
    ).read_text()
    config = json.loads(text)
    if request.param == "prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


@pytest.fixture(scope="module")
def codecs(definition):
    return (
        Tokenizer.from_str(definition),
        TaskTokenizer(definition),
        TaskDecoder(definition),
    )


def unpack_token_ids(packed_ids):
    return [np.frombuffer(buffer, "<u4").tolist() for buffer in packed_ids]


@settings(database=None, deadline=None, max_examples=400)
@given(texts=TEXTS, positions=st.sets(st.integers(0, 150), max_size=30))
def test_token_ids_match_reference_for_any_chunk_boundaries(codecs, texts, positions):
    reference, tokenizer, decoder = codecs
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    column = pa.array(texts, pa.string())
    assert unpack_token_ids(tokenizer.encode(column).to_pylist()) == expected_ids

    data, offsets = flatten_bytes(column)
    split_points = [
        pos for pos in positions if pos < len(data) and data[pos] & 0xC0 != 0x80
    ]
    chunks = Chunks(
        data, offsets, np.union1d(np.array(split_points, np.int64), offsets)
    )
    merged_ids = merge_chunk_ids(
        chunks, tokenizer.encode(chunks.contents()), tokenizer.encode
    )
    assert unpack_token_ids(merged_ids.to_pylist()) == expected_ids
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert decoder.decode(merged_ids).to_pylist() == expected_texts


def test_chunk_boundaries_are_shift_invariant():
    passage = sentences(generate_words(0, 2_000))
    original_chunks = Chunks.of(pa.array([passage]), 128).contents().to_pylist()
    shifted_chunks = Chunks.of(
        pa.array(["other text", f"a new start {passage}"]), 128
    ).contents()
    assert len(original_chunks) > 50 and set(original_chunks[2:]) <= set(
        shifted_chunks.to_pylist()
    )


def test_encoding_reuses_shared_chunks_and_matches_reference(spark, word_vocabulary):
    shared_text = sentences(generate_words(0, 400))
    texts = [
        f"{sentences(generate_words(n, 9 * n))} {shared_text} end {n}"
        for n in range(1, 9)
    ]
    texts += [sentences(generate_words(50, 400)), *EDGE_CASE_TEXTS]
    encoded_df = encode_documents(
        documents(spark, texts), word_vocabulary, chunk_bytes=64
    )
    actual = index_by_doc_id(decode_documents(encoded_df, word_vocabulary))
    reference = Tokenizer.from_file(word_vocabulary)
    for doc_id, text in enumerate(texts):
        expected_ids = reference.encode(text or "", add_special_tokens=False).ids
        assert unpack_token_ids([actual[doc_id].ids]) == [expected_ids]
        assert actual[doc_id].decoded == reference.decode(
            expected_ids, skip_special_tokens=False
        )
    assert (
        all(actual[doc_id].n_reused > 15 for doc_id in range(8))
        and actual[8].n_reused == 0
    )


def test_handles_edge_cases_and_empty_input(hostile, no_documents, byte_vocabulary):
    rows = decode_documents(
        encode_documents(hostile, byte_vocabulary), byte_vocabulary
    ).collect()
    expected = [(row.doc_id, row.text or "") for row in hostile.collect()]
    assert sorted(((row.doc_id, row.decoded) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert encode_documents(no_documents, byte_vocabulary).count() == 0
