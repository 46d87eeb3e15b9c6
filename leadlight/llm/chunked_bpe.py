"""BPE encoding and decoding. Text duplicated across the corpus is encoded only once.

Texts are split into content-defined chunks, and only the chunk digests are shuffled to find
duplicates. Each duplicate chunk is encoded from the lowest `doc_id` containing it, and its token
ids are joined to every document that uses it. Each document's remaining chunks are then encoded,
and the tokens at chunk boundaries are corrected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadlight.llm.arrays import Batches, parent_row_indices, slice_batches
from leadlight.llm.chunking import Chunks, merge_chunk_ids
from leadlight.llm.staging import StagingArea, split_by_id_bitmap, select_text_columns
from leadlight.llm.tokenizer import TaskDecoder, TaskTokenizer, broadcast_tokenizer
from leadlight.runtime import materialize


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    *,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` and the chunk counts `n_chunks` and `n_reused`.

    The ids exactly match encoding the full text with the `tokenizers` file, and are stored as
    little-endian unsigned 32-bit integers. Null or empty text produces no ids. Duplicate rows and
    rows with a null `doc_id` are encoded like any other row, and extra columns are ignored.
    `decode` adds the same column as `decode_documents`, without a second Python worker per task.
    """
    texts = select_text_columns(documents)
    definition = broadcast_tokenizer(texts.sparkSession, tokenizer_path)
    with StagingArea(texts.sparkSession) as staging:
        occurrences = staging.table(
            _get_chunk_occurrences(texts.filter(F.isnotnull("doc_id")), chunk_bytes)
        )
        recurring_chunks = staging.table(
            occurrences.groupBy("digest")
            .agg(F.count("*").alias("uses"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("uses") > 1)
        )
        encoded_chunks = materialize(
            _encode_recurring_chunks(recurring_chunks, texts, definition, chunk_bytes)
        )
        shared_occurrences = occurrences.join(recurring_chunks, "digest", "left_semi")
        chunk_refs = materialize(shared_occurrences.repartition("doc_id").distinct())

    def encode_batches(batches: Batches) -> Batches:
        tokenizer = TaskTokenizer(definition.value)
        for batch in slice_batches(batches):
            chunks = Chunks.of(batch["text"], chunk_bytes)
            digests, shared_ids = batch["shared"].flatten().flatten()
            indices = (
                pc.index_in(chunks.digests(), digests).fill_null(-1).to_numpy().copy()
            )
            misses = np.flatnonzero(indices < 0)
            indices[misses] = len(shared_ids) + np.arange(len(misses))
            encodings = pa.concat_arrays(
                [shared_ids, tokenizer.encode(chunks.contents().take(misses))]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": merge_chunk_ids(
                        chunks, encodings.take(indices), tokenizer.encode
                    ),
                    "n_chunks": np.diff(chunks.offsets),
                    "n_reused": np.diff(
                        chunks.offsets - np.searchsorted(misses, chunks.offsets)
                    ),
                }
            )

    shared_agg = F.collect_list(F.struct("digest", "ids")).alias("shared")
    shared_by_doc = (
        chunk_refs.join(encoded_chunks, "digest").groupBy("doc_id").agg(shared_agg)
    )
    matched, unmatched = split_by_id_bitmap(texts, chunk_refs, "doc_id")
    input_df = matched.join(shared_by_doc, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    schema = "doc_id long, ids binary, n_chunks long, n_reused long"
    if not decode:
        return input_df.mapInArrow(encode_batches, schema)
    return input_df.mapInArrow(
        lambda batches: _decode_batches(definition, encode_batches(batches)),
        f"{schema}, decoded string",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and add or replace the `decoded` column.

    Null or empty ids decode to an empty string. Information that the tokenizer discards, such as
    case, is not restored.
    """
    decode = partial(
        _decode_batches, broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    )
    df = encoded_df.drop("decoded")
    return df.mapInArrow(
        decode, StructType([*df.schema, StructField("decoded", StringType())])
    )


def _decode_batches(definition: Broadcast, batches: Batches) -> Batches:
    decoder = TaskDecoder(definition.value)
    for batch in slice_batches(batches, "ids"):
        yield batch.append_column("decoded", decoder.decode(batch["ids"]))


def _get_chunk_occurrences(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the `doc_id` and `digest` of every chunk occurrence."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            chunks = Chunks.of(batch["text"], chunk_bytes)
            doc_ids = batch["doc_id"].take(parent_row_indices(chunks.offsets))
            yield pa.record_batch({"doc_id": doc_ids, "digest": chunks.digests()})

    return texts.mapInArrow(hash_chunks, "doc_id long, digest binary")


def _encode_recurring_chunks(
    recurring_chunks: DataFrame,
    texts: DataFrame,
    definition: Broadcast,
    chunk_bytes: int,
) -> DataFrame:
    """Return the token `ids` of every recurring chunk, keyed by `digest`."""

    def encode_chunks(batches: Batches) -> Batches:
        tokenizer = TaskTokenizer(definition.value)
        for batch in slice_batches(batches):
            chunks = Chunks.of(batch["text"], chunk_bytes)
            digests = chunks.digests()
            indices = pc.index_in(
                batch["wanted"].flatten().unique(), digests
            ).drop_null()
            ids = tokenizer.encode(chunks.contents().take(indices))
            yield pa.record_batch({"digest": digests.take(indices), "ids": ids})

    digests_by_doc = recurring_chunks.groupBy("doc_id").agg(
        F.collect_list("digest").alias("wanted")
    )
    source_docs = split_by_id_bitmap(texts, recurring_chunks, "doc_id")[0].join(
        digests_by_doc, "doc_id"
    )
    return source_docs.distinct().mapInArrow(encode_chunks, "digest binary, ids binary")
