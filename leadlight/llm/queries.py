"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains `documents`, `labels`, `embeddings` and `pages`. Vocabulary files are read
from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.llm.chunked_bpe import encode_documents
from leadlight.llm.jaccard_join import find_similarity_components
from leadlight.llm.language_model import score_with_interpolation
from leadlight.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from leadlight.llm.passages import remove_repeated_passages
from leadlight.llm.quality_classifier import QualityModel
from leadlight.llm.quality_rules import evaluate_structure_rules
from leadlight.llm.tokenizer import ID_BYTES
from leadlight.llm.toxicity import ToxicityModel
from leadlight.llm.url_rules import apply_url_rules
from leadlight.llm.vector_search import quantize, find_top_k_matches
from leadlight.runtime import create_small_dataframe
from leadlight.sources.tables import repartition_if_small, table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning a small `documents` table across all cores."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return repartition_if_small(df, [path]) if table_name == "documents" else df


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return QualityModel.fit(
        documents, _read_training_labels(spark, data_dir, "quality"), ["n_chars"]
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    evaluated = evaluate_structure_rules(
        read_corpus_table(spark, data_dir, "documents")
    )
    trailing_cols = ["n_distinct_words", "n_capitals"]
    return evaluated.select(
        *(name for name in evaluated.columns if name not in trailing_cols),
        *trailing_cols
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, _read_training_labels(spark, data_dir, "toxic")
    )
    return _build_predictions(
        model.score(documents, TOXICITY_THRESHOLD), TOXICITY_THRESHOLD
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_with_interpolation(documents, _doc_id_checksum() % 10 != 0).scores


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(documents, path, decode=True).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return find_top_k_matches(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and whether the URL rules allow it."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, schema)
    ).drop("url")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_similarity_components(documents, width=3, threshold=0.9)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_predictions(
        fit_quality_model(spark, data_dir).score(documents), QUALITY_THRESHOLD
    )


def _doc_id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return (_doc_id_checksum() % 4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label).alias("label"))


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *scores.columns[2:])
