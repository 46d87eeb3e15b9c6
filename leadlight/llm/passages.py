"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. Reduce each text to its compact windows under a few hash functions.
2. Join each window to the first occurrence of its min-hash, so a passage in a million documents
   produces a million matches rather than all pairs.
3. Use an interval join to find the passages on which enough hash functions agree.
4. Verify those candidates against their source by Jaccard similarity.
5. Group failed candidates by content to find exact duplicates among them. These arise when the
   document with the first occurrence contains only part of the passage.
6. Compare passages not yet fully removed with all other earlier passages that share enough
   min-hashes, deduplicated by content. Large buckets are split into tiles for this search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.llm.arrays import (
    Batches,
    to_binary_array,
    extract_spans,
    flatten_bytes,
    flatten_list,
    concat_binary_rows,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    slice_batches,
)
from leadlight.llm.compact_windows import (
    MAX_DRIFT,
    PassageMatches,
    build_compact_windows,
    find_candidate_runs,
    similar_passages,
)
from leadlight.llm.passage_buckets import BucketTiles, iter_bucket_runs
from leadlight.llm.staging import (
    StagingArea,
    join_with_prefilter,
    split_by_id_bitmap,
    select_text_columns,
)
from leadlight.llm.words import hash_windows, hash_shingles, split_words
from leadlight.runtime import materialize

_WINDOWS_SCHEMA = "doc_id long, min_hash long, function byte, root int, before int, after int, tied boolean"
_CANDIDATES_SCHEMA = "doc_id long, source_id long, shift long, first long, end long"
_VERIFICATION_SCHEMA = (
    "doc_id long, source_id long, firsts array<long>, ends array<long>, "
    "failed array<long>, contents array<long>"
)
_BUCKET_ENTRIES_SCHEMA = (
    "bucket long, doc_id long, seeks boolean, first int, end int, roots array<int>"
)
_RUNS_SCHEMA = "doc_id long, source_id long, firsts long, ends long"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed_words long, "
    "removed array<struct<first_word: long, end_word: long, source_id: long>>"
)
# Approximate number of windows per batch in the interval join.
_WINDOW_BATCH_SIZE = 1 << 16
# Approximate number of queries per bucket tile, and likewise of candidate sources.
TILE_MEMBERS = 2_048
# Approximate number of members per batch when small tiles are searched together.
_MEMBER_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching criteria and MinHash settings for duplicate passage detection.

    Passages of `min_words` words are compared as sets of `shingle_words`-word shingles, with ASCII
    letters lowercased. Exact duplicates are always found. A near duplicate is verified against
    every earlier passage that shares `agreeing` of its `functions` min-hashes, regardless of where
    those first occur. Each min-hash matches with probability equal to the Jaccard similarity.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    functions: int = 4
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.agreeing <= self.functions
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and 1 <= agreeing <= functions"
            )

    @property
    def length(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Find spans [`first_word`, `end_word`) of `doc_id` that duplicate an earlier `source_id`.

        Word indices are zero-based. Overlapping or adjacent spans merge and keep the first's source.
        """
        spark = documents.sparkSession
        texts = select_text_columns(documents).filter(F.isnotnull("doc_id"))
        with StagingArea(spark) as staging:
            # Each step drops its own staging tables to limit peak disk usage.
            with StagingArea(spark) as step_staging:
                windows = step_staging.table(
                    texts.mapInArrow(self._windows, _WINDOWS_SCHEMA)
                )
                matched = staging.table(_match_first_occurrences(windows, step_staging))
            with StagingArea(spark) as step_staging:
                spans = staging.table(self._first_spans(matched, texts, step_staging))
            with StagingArea(spark) as step_staging:
                entries = staging.table(
                    self._partnered_entries(matched, spans, step_staging)
                )
            tiles = _split_buckets_into_tiles(
                staging.table(self._members(entries, texts)), staging
            )
            bucket_spans = self._spans(
                tiles.mapInArrow(self._search_tiles, _RUNS_SCHEMA)
            )
            return materialize(_merge_spans(spans.union(bucket_spans)))

    def _first_spans(
        self, matched: DataFrame, texts: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Find spans similar to their first occurrence, or identical to any earlier passage."""
        candidates = staging.table(
            matched.mapInArrow(self._candidates, _CANDIDATES_SCHEMA)
        )
        with_tokens = self._with_tokens(candidates, texts, staging)
        results = staging.table(
            with_tokens.mapInArrow(self._verdicts, _VERIFICATION_SCHEMA)
        )
        runs = results.select(
            "doc_id", "source_id", F.inline(F.arrays_zip("firsts", "ends"))
        )
        return _merge_spans(
            self._spans(runs.union(_find_duplicate_failed_passages(results, staging)))
        )

    def _spans(self, runs: DataFrame) -> DataFrame:
        """Convert passage runs to the word spans they cover."""
        return runs.select(
            "doc_id",
            F.col("firsts").alias("first_word"),
            (F.col("ends") + self.min_words - 1).alias("end_word"),
            "source_id",
        )

    def _windows(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, offsets = hash_shingles(batch["text"], self.shingle_words)
            for function in range(self.functions):
                hashes = mix64(tokens + function)
                root, first, end, tied = build_compact_windows(
                    hashes, offsets, self.length
                )
                doc_idx = np.searchsorted(offsets, root, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "min_hash": hashes[root].view(np.int64),
                        "function": np.full(len(root), function, np.int8),
                        "root": (root - offsets[doc_idx]).astype(np.int32),
                        "before": (root - first).astype(np.int32),
                        "after": (end - root).astype(np.int32),
                        "tied": tied,
                    }
                )

    def _candidates(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "windows", _WINDOW_BATCH_SIZE):
            windows, offsets = flatten_list(batch["windows"])
            source, shift, first, end, function, is_original, *_ = (
                field.to_numpy(zero_copy_only=False) for field in windows.flatten()
            )
            # Encode the row index in the high bits so that ranges never overlap across documents.
            base = parent_row_indices(offsets) << 32
            matches = PassageMatches(
                source, shift.astype(np.int64), base + first, base + end
            )
            runs = find_candidate_runs(
                matches, function, is_original, self.functions, self.agreeing
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(runs.first >> 32),
                    "source_id": runs.source,
                    "shift": runs.shift,
                    "first": runs.first & 0xFFFFFFFF,
                    "end": runs.end & 0xFFFFFFFF,
                }
            )

    def _with_tokens(
        self, candidates: DataFrame, texts: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Join both sides' 32-bit tokens, sliced to the compared range to reduce shuffle size."""
        referenced_texts, _ = split_by_id_bitmap(
            texts, candidates, "doc_id", "source_id"
        )
        tokens = staging.table(self._tokens(referenced_texts))
        return (
            candidates.join(
                tokens.withColumnRenamed("doc_id", "source_id"), "source_id"
            )
            .withColumn(
                "source", self._stretch(F.col("first") + F.col("shift"), MAX_DRIFT)
            )
            .drop("all")
            .join(tokens, "doc_id")
            .withColumn("own", self._stretch(F.col("first"), 0))
            .select("doc_id", "source_id", "first", "source", "own")
        )

    def _tokens(self, texts: DataFrame) -> DataFrame:
        """Return each text's 32-bit tokens in the `all` column, left-padded with zeros."""
        margin = self.length + MAX_DRIFT

        def tokenise(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                tokens, offsets = hash_shingles(batch["text"], self.shingle_words)
                bounds = lengths_to_offsets(np.diff(offsets) + margin)
                padded = np.zeros(bounds[-1], np.uint32)
                padded[concat_ranges(bounds[:-1] + margin, np.diff(offsets))] = (
                    tokens >> 32
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "all": to_binary_array(padded, bounds),
                }
                yield pa.record_batch(columns)

        return texts.mapInArrow(tokenise, "doc_id long, all binary").distinct()

    def _stretch(self, first: Column, margin: int) -> Column:
        """Slice the tokens of a passage run starting at `first`, plus `margin` on each side."""
        size = 4 * (F.col("end") - F.col("first") + self.length - 1 + 2 * margin).cast(
            "int"
        )
        start = 4 * (first + self.length + MAX_DRIFT - margin).cast("int") + 1
        return F.rpad(F.substring("all", start, size), size, F.lit(b"\0"))

    def _verdicts(self, batches: Batches) -> Batches:
        """Verify candidates, yielding matching runs and the content hashes of failed passages."""
        for batch in slice_batches(batches, "own"):
            results = []
            for doc_id, source_id, first, source, query in zip(
                *batch.to_pydict().values()
            ):
                source = np.frombuffer(source, np.uint32)
                query = np.frombuffer(query, np.uint32)
                is_similar = np.zeros(len(query) - self.length + 1, bool)
                if source_id != doc_id:
                    is_similar = similar_passages(
                        query, source, self.length, self.threshold
                    )
                edges = first + np.flatnonzero(
                    np.diff(is_similar, prepend=False, append=False)
                )
                results.append(
                    (edges[::2], edges[1::2], first + np.flatnonzero(~is_similar))
                )
            starts, ends, failed = (
                pa.array(rows, pa.list_(pa.int64())) for rows in zip(*results)
            )

            data, bounds = flatten_bytes(batch["own"])
            positions, offsets = flatten_list(failed)
            base = (bounds[:-1] // 4 - batch["first"].to_numpy())[
                parent_row_indices(offsets)
            ]
            hashes = hash_windows(data.view(np.uint32), self.length)[
                base + positions.to_numpy()
            ]
            content_hashes = to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["source_id"],
                    starts,
                    ends,
                    failed,
                    content_hashes,
                ],
                ["doc_id", "source_id", "firsts", "ends", "failed", "contents"],
            )

    def _partnered_entries(
        self, matched: DataFrame, spans: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Return the queries that have an earlier source in their bucket, and those sources."""
        with_spans = matched.join(_group_spans_by_document(spans), "doc_id", "left")
        entries = staging.table(
            with_spans.mapInArrow(self._entries, _BUCKET_ENTRIES_SCHEMA)
        )
        is_query, doc_id = F.col("seeks"), F.col("doc_id")
        buckets = staging.table(
            entries.groupBy("bucket")
            .agg(
                F.min(F.when(~is_query, doc_id)).alias("first_id"),
                F.max(F.when(is_query, doc_id)).alias("last_id"),
            )
            .filter(F.col("first_id") < F.col("last_id"))
        )
        has_pair = F.when(is_query, doc_id > F.col("first_id")).otherwise(
            doc_id < F.col("last_id")
        )
        return (
            entries.join(buckets, "bucket").filter(has_pair).drop("first_id", "last_id")
        )

    def _members(self, entries: DataFrame, texts: DataFrame) -> DataFrame:
        """Add `tokens` to the entries and deduplicate sources, keeping the smallest `doc_id`."""
        referenced_texts, _ = split_by_id_bitmap(texts, entries, "doc_id")
        query_id = F.when(F.col("seeks"), F.col("doc_id")).alias("seeker")
        first = F.when(F.col("seeks"), F.col("first")).otherwise(0).alias("first")
        return (
            self._tokens(referenced_texts)
            .join(entries, "doc_id")
            .withColumn("tokens", self._stretch(F.col("first"), MAX_DRIFT))
            .groupBy("bucket", "seeks", query_id, first, "roots", "tokens")
            .agg(F.min("doc_id").alias("doc_id"))
            .drop("seeker")
        )

    def _entries(self, batches: Batches) -> Batches:
        """Yield a source row per passage run and bucket, plus a query row unless already removed."""
        for batch in slice_batches(batches, "windows", _WINDOW_BATCH_SIZE):
            windows, offsets = flatten_list(batch["windows"])
            source, _, first, end, function, is_original, root, min_hash = (
                field.to_numpy(zero_copy_only=False) for field in windows.flatten()
            )
            doc_idx = parent_row_indices(offsets)
            first, end, root = (
                (doc_idx << 32) + position for position in (first, end, root)
            )
            seen_earlier = source < batch["doc_id"].to_numpy()[doc_idx]

            spans, offsets = flatten_list(batch["removed"])
            span_starts, span_ends = (
                (parent_row_indices(offsets) << 32) + f.to_numpy()
                for f in spans.flatten()[:2]
            )
            removed = (span_starts, span_ends - self.min_words + 1)
            empty = (span_starts[:0], span_ends[:0])
            for is_query, excluded in ((True, removed), (False, empty)):
                runs = iter_bucket_runs(
                    first, end, function, excluded, self.functions, self.agreeing
                )
                for window_idx, starts, ends in runs:
                    # Skip sources that are the first occurrence of every min-hash: already checked.
                    mask = (
                        seen_earlier[window_idx].all(0)
                        if is_query
                        else ~is_original[window_idx].all(0)
                    )
                    window_idx = window_idx[:, mask]
                    starts = starts[mask]
                    ends = ends[mask]
                    roots = (root[window_idx] - starts).T.ravel().astype(np.int32)
                    yield pa.record_batch(
                        {
                            "bucket": np.bitwise_xor.reduce(min_hash[window_idx]),
                            "doc_id": batch["doc_id"].take(starts >> 32),
                            "seeks": np.full(len(starts), is_query),
                            "first": (starts & 0xFFFFFFFF).astype(np.int32),
                            "end": (ends & 0xFFFFFFFF).astype(np.int32),
                            "roots": to_list_array(
                                roots, self.agreeing * np.arange(len(starts) + 1)
                            ),
                        }
                    )

    def _search_tiles(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "members", _MEMBER_BATCH_SIZE):
            matches = list(
                BucketTiles(batch["members"], self.length, self.threshold).matches()
            )
            columns = np.array(matches, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                list(columns), ["doc_id", "source_id", "firsts", "ends"]
            )


def remove_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each `text` the passages already present in a document with a smaller `doc_id`.

    Every row is returned, with `n_words` (before removal), `n_removed_words` and the `removed` word
    spans; these overwrite columns of the same names. All other text is preserved byte for byte, and
    a full duplicate becomes blank. Duplicates within one document are kept. Null texts and rows
    with a null `doc_id` pass through unchanged, and duplicate rows are processed identically.
    """
    spans = _group_spans_by_document(config.repeats(documents))
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    inputs = documents.drop(*added_schema.names)
    return join_with_prefilter(inputs, spans).mapInArrow(
        _remove_spans, StructType([*inputs.schema, *added_schema])
    )


def _match_first_occurrences(windows: DataFrame, staging: StagingArea) -> DataFrame:
    """Join windows whose min-hash spans several documents to its first occurrence, per document."""
    first_occurrences = staging.table(
        windows.groupBy("min_hash")
        .agg(
            F.min(F.struct("doc_id", "root")).alias("holder"),
            F.max("doc_id").alias("last_id"),
            F.bool_or("tied").alias("ambiguous"),
        )
        .filter(F.col("holder.doc_id") != F.col("last_id"))
        .drop("last_id")
    )
    root = F.col("root")
    window = F.struct(
        F.col("holder.doc_id").alias("source"),
        (F.col("holder.root") - root).alias("shift"),
        (root - F.col("before")).alias("first"),
        (root + F.col("after")).alias("end"),
        "function",
        # Tied roots may misalign a copy with the first occurrence, which then needs a content check.
        ((F.col("holder") == F.struct("doc_id", "root")) & ~F.col("ambiguous")).alias(
            "original"
        ),
        "root",
        "min_hash",
    )
    matched = windows.join(first_occurrences, "min_hash").select(
        "doc_id", window.alias("window")
    )
    by_document = matched.repartition("doc_id").distinct().groupBy("doc_id")
    return by_document.agg(F.collect_list("window").alias("windows"))


def _find_duplicate_failed_passages(
    results: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return failed passages identical to a failed one in an earlier document, as length-1 runs."""
    failed = results.select("doc_id", F.inline(F.arrays_zip("failed", "contents")))
    first_occurrences = staging.table(
        failed.groupBy("contents")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("source_id") != F.col("last_id"))
    )
    duplicates = failed.join(first_occurrences, "contents").filter(
        F.col("doc_id") != F.col("source_id")
    )
    return duplicates.select("doc_id", "source_id", "failed", F.col("failed") + 1)


def _split_buckets_into_tiles(members: DataFrame, staging: StagingArea) -> DataFrame:
    """Group `members` into tiles so that each query-source pair of a bucket is in exactly one."""
    is_query = F.col("seeks")
    large_buckets = staging.table(
        members.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_query) / TILE_MEMBERS).alias("rows"),
            F.ceil(F.count_if(~is_query) / TILE_MEMBERS).alias("columns"),
        )
        .filter(F.col("rows") * F.col("columns") > 1)
    )

    def explode_tile_indices(axis: str, is_partitioned: Column) -> Column:
        count = F.coalesce(axis, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("doc_id", "first", "tokens"), count))
        return F.explode(
            F.when(is_partitioned, salt).otherwise(F.sequence(F.lit(0), count - 1))
        )

    member = F.struct("doc_id", "seeks", "first", "roots", "tokens")
    return (
        members.join(large_buckets, "bucket", "left")
        .withColumn("row", explode_tile_indices("rows", is_query))
        .withColumn("column", explode_tile_indices("columns", ~is_query))
        .repartition("bucket", "row", "column")
        .groupBy("bucket", "row", "column")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted `removed` array."""
    span = F.struct("first_word", "end_word", "source_id")
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("removed")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("first_word") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "island")
        .agg(
            F.min(F.struct("first_word", "source_id")).alias("first"),
            F.max("end_word").alias("end_word"),
        )
        .select("doc_id", "first.first_word", "end_word", "first.source_id")
    )


def _remove_spans(batches: Batches) -> Batches:
    """Delete the `removed` spans and their trailing whitespace from each text."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        bounds = flatten_bytes(batch["text"])[1]
        spans, offsets = flatten_list(batch["removed"])
        first, end, _ = (field.to_numpy() for field in spans.flatten())
        doc_idx, n_words = parent_row_indices(offsets), np.diff(words.offsets)
        # A span can only be out of bounds if two different texts share an id.
        doc_idx, first, end = (
            column[end <= n_words[doc_idx]] for column in (doc_idx, first, end)
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(bounds)))

        word_starts = np.append(words.starts, len(words.data))
        span_starts = word_starts[words.offsets[doc_idx] + first]
        span_ends = np.minimum(
            word_starts[words.offsets[doc_idx] + end], bounds[doc_idx + 1]
        )
        retained_starts = np.sort(np.append(bounds[:-1], span_ends))
        retained_ends = np.sort(np.append(bounds[1:], span_starts))
        segments = extract_spans(words.data, retained_starts, retained_ends)
        cleaned_texts = concat_binary_rows(segments, offsets + np.arange(len(bounds)))
        indices = pa.array(
            np.arange(len(cleaned_texts)), mask=np.asarray(batch["text"].is_null())
        )

        columns = dict(zip(batch.schema.names[:-1], batch.columns))
        columns["text"] = cleaned_texts.take(indices).view(pa.string())
        columns["n_words"] = n_words
        columns["n_removed_words"] = np.diff(lengths_to_offsets(end - first)[offsets])
        yield pa.record_batch(
            {**columns, "removed": to_list_array(*flatten_list(batch["removed"]))}
        )
