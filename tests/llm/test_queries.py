"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadlight.llm import __main__ as command_line
from leadlight.llm import queries, queries_sql
from leadlight.runtime import materialize
from tests.llm.corpora import (
    index_by_doc_id,
    changed,
    generate_words,
    sentences,
    words_of,
)
from tests.support import assert_same_rows, pairwise_auc

REFERENCE_SQL = {
    queries.quality_rules: queries_sql.TEXT_STATISTICS,
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS,
    queries.url_filters: queries_sql.URL_VERDICTS,
    queries.jaccard_join: queries_sql.SHINGLE_COMPONENTS,
}


def load_texts_by_id(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def encode_token_bytes(tokenizer, text, *extra_ids):
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, *extra_ids], "<u4"
    ).tobytes()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_data, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.register(name, pq.read_table(f"{small_data}/{name}.parquet"))
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, small_data).select(expected.column_names), expected)


def test_cli_writes_query_result(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["exact-top-k", "--data", small_data, "--output", f"{tmp_path}/found"]
    )
    assert set(pq.read_table(f"{tmp_path}/found")["rank"].to_pylist()) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_token_digests_match_reference_tokenizer(
    spark, small_data, byte_vocabulary, word_vocabulary
):
    texts = load_texts_by_id(small_data)
    tokenizer = Tokenizer.from_file(word_vocabulary)
    results = index_by_doc_id(queries.bpe_round_trip(spark, small_data))
    for doc_id, text in texts.items():
        ids = encode_token_bytes(tokenizer, text)
        decoded = tokenizer.decode(
            np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False
        )
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        assert results[doc_id][1:4] == (len(ids) // 4, *digests)

    tokenizer = Tokenizer.from_file(byte_vocabulary)
    for row in queries.best_fit_packing(spark, small_data).collect():
        ids = encode_token_bytes(tokenizer, texts[row.doc_id], 0)
        assert row.ids_crc32 == zlib.crc32(
            ids[4 * row.start : 4 * (row.start + row.length)]
        )


def test_scoring_and_dedup_return_every_document(spark, small_data):
    scores = index_by_doc_id(queries.lm_scoring(spark, small_data))
    deduplicated = index_by_doc_id(queries.substring_dedup(spark, small_data))
    for doc_id, text in load_texts_by_id(small_data).items():
        assert scores[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 10 == 0)
        assert (
            scores[doc_id].n_tokens - 1
            == deduplicated[doc_id].n_words
            == len(words_of(text))
        )
        assert (deduplicated[doc_id].text == text) == (
            deduplicated[doc_id].n_removed_words == 0
        )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, large_data, query, label):
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    predictions = (
        query(spark, large_data).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    assert {zlib.crc32(b"%d" % doc_id) % 4 for doc_id in predictions["doc_id"]} == {2}
    assert pairwise_auc(predictions["score"], predictions[label]) > 0.97
    assert (predictions["predicted"] == predictions[label]).mean() > 0.98


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 100 clean documents, 30 low-quality ones and 3 full or partial copies."""
    clean = [generate_words(n, 100 + 4 * n) for n in range(100)]
    low_quality = [" | ".join(generate_words(n, 150)).upper() for n in range(100, 130)]
    partial_copy = (
        generate_words(500, 100) + clean[70][100:200] + generate_words(501, 100)
    )
    texts = [*map(sentences, clean), *low_quality]
    texts += map(sentences, [clean[50], changed(clean[60], [33], "edit"), partial_copy])
    ids = range(len(texts))
    data_dir = tmp_path_factory.mktemp("planted")
    columns = {"lang": ["en"] * len(ids), "source": ["web"] * len(ids)}
    documents = {
        "doc_id": ids,
        "text": texts,
        **columns,
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    quality = [int(not 100 <= n < 130) for n in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_packs_each_clean_passage_once(spark, planted, byte_vocabulary):
    packed = {}
    for row in sorted(corpus_pipeline.run_pipeline(spark, planted).collect()):
        packed[row.doc_id] = packed.get(row.doc_id, b"") + row.ids
    expected = {n: text for n, text in load_texts_by_id(planted).items() if n < 100}
    expected[132] = sentences(generate_words(500, 100) + generate_words(501, 100))
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    ids = [
        np.frombuffer(token_bytes, "<u4")[:-1].tolist()
        for token_bytes in packed.values()
    ]
    texts = dict(zip(packed, tokenizer.decode_batch(ids)))
    assert words_of(texts.pop(132)) == words_of(expected.pop(132))
    assert texts == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_tables(
    spark, planted, hostile, no_documents, name, stage
):
    result_df = materialize(stage(spark, hostile, planted))
    assert name == "best_fit_packing" or result_df.dtypes == hostile.dtypes
    assert result_df.where("doc_id = 1").count() == 1
    assert stage(spark, no_documents, planted).count() == 0


def test_near_duplicate_removal_keeps_one_row_per_duplicate_group(spark, planted):
    text_a, text_b, text_c = (sentences(generate_words(n, 60)) for n in range(3))
    expected = [
        (1, text_a, "en", "books", 1, {"a": 1}, 5),
        (3, text_b, "en", "web", 2, None, 6),
        (3, text_c, "en", "web", 3, None, 7),
        (4, None, None, None, None, None, None),
    ]
    duplicates = [
        expected[0],
        expected[3],
        (1, text_a, "en", "web", 1, {"b": 2}, 8),
        (2, text_a, "en", "web", 1, None, 9),
        (None, text_b, "en", "web", 2, None, 10),
    ]
    base_schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = spark.createDataFrame(
        duplicates + expected, f"{base_schema}, row map<string, int>, count int"
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, docs_df.coalesce(2), planted
    )
    assert (
        list(map(tuple, deduplicated_df.orderBy("doc_id", "n_chars").collect()))
        == expected
    )
