"""Pipeline from raw documents to training sequences: filter, deduplicate, tokenize and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. All but
the last return the columns of `documents`. Cheap filters run first to reduce the join inputs.
Near-duplicate documents are dropped before repeated passages are removed, because the reverse
order would leave fragments of those documents behind.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. A
null `lang`, `source` or `n_chars` is treated as a regular value. Extra columns, regardless of
name, pass through unchanged until the packing stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.llm.jaccard_join import find_similarity_components
from leadlight.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from leadlight.llm.passages import remove_repeated_passages
from leadlight.llm.quality_rules import evaluate_structure_rules
from leadlight.llm.queries import (
    BYTE_VOCABULARY,
    QUALITY_THRESHOLD,
    fit_quality_model,
    read_corpus_table,
    vocabulary_path,
)
from leadlight.llm.staging import join_with_prefilter, split_by_id_bitmap
from leadlight.operators.skew import first_per_key
from leadlight.runtime import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    If any row is rejected, all rows with its `doc_id` are dropped. Rows with a null `doc_id` are
    also dropped.
    """
    return _drop_rejected(docs, evaluate_structure_rules(docs).filter(~F.col("kept")))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier scores below the quality threshold.

    The classifier is trained on the raw corpus, which still contains low-quality examples. Null
    text is scored as empty. If any row is rejected, all rows with its `doc_id` are dropped. Rows
    with a null `doc_id` are also dropped.
    """
    scores = fit_quality_model(spark, sf_dir).score(docs)
    return _drop_rejected(
        docs, materialize(scores.filter(F.col("score") < QUALITY_THRESHOLD))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each connected component of near-duplicate documents.

    Documents match at a Jaccard similarity threshold of 80% over five-word shingles. Rows are also
    deduplicated on `doc_id` and `text`, and rows with a null `doc_id` are dropped. Null and blank
    texts never match other documents and are kept.
    """
    duplicates = find_similarity_components(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return _drop_rejected(_deduplicate_documents(docs), duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, dropping documents that lose all words.

    `n_chars` is recomputed for modified texts. Null and blank texts and rows with a null `doc_id`
    pass through unchanged. Duplicate rows have the same passages removed.
    """
    nested_docs = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduped = remove_repeated_passages(nested_docs)
    changed = F.col("n_removed_words") > 0
    length = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
    updates = {"text": F.col("text"), "n_chars": length}
    columns = (
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped.filter(
        ~changed | (F.col("n_removed_words") < F.col("n_words"))
    ).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token `ids`, their checksum, and its position in a 2,048-token sequence.

    Null or empty text produces only the end-of-text token. Duplicate rows and rows with a null
    `doc_id` are packed like any other row.
    """
    pieces = tokenize_and_split(docs, vocabulary_path(BYTE_VOCABULARY))
    packed = assign_pieces_to_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rejected documents, and rows with a null `doc_id`, which can't be checked."""
    return join_with_prefilter(
        docs.filter(F.isnotnull("doc_id")), rejected.select("doc_id"), "left_anti"
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id` and `text`. Only texts with duplicate ids are shuffled."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return docs
    candidates, unique_docs = split_by_id_bitmap(docs, duplicate_ids, "doc_id")
    deduped = first_per_key(
        candidates, ["doc_id", "text"], ["source", "lang", "n_chars"]
    )
    return unique_docs.unionByName(deduped)
