"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar sets must share prefix tokens under every global token ordering (Rong et al., 2013). The
rarest-first ordering buckets documents and generates candidates, additional orderings filter
them, and only pairs that pass every prefix filter are compared in full.

A document's set is its distinct shingles, with A to Z lower-cased. A text with fewer words than
the shingle width is one shingle. A null or blank text has an empty set and matches nothing. Rows
with the same `doc_id` are one document, rows with a null `doc_id` are dropped, and other columns
are ignored.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.llm.components import connected_components
from leadlight.llm.shingle_sets import SIGNATURE_WORDS, ShingleSets
from leadlight.llm.staging import (
    StagingArea,
    broadcast_if_small,
    join_with_prefilter,
    split_by_id_bitmap,
    select_text_columns,
)
from leadlight.runtime import materialize

# Large buckets are salted into tiles of about this many members, each with its own join key.
TILE_MEMBERS = 256


def find_similarity_components(
    documents: DataFrame, *, width: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (smallest reachable id).

    Two documents are connected if their similarity is at least `threshold`. The result is exact,
    yet the cost of a group of near-duplicates is linear in its size: each document is first
    compared with its buckets' pivots, and then only with members of other components.
    """
    with StagingArea(documents.sparkSession) as staging:
        join = _PrefixJoin(documents, width, threshold, orders, staging)
        components = connected_components(join.verify(join.pivot_candidates()), staging)
        cross_edges = join.verify(join.candidates_across(components)).select(
            "left_id", "right_id"
        )
        if not cross_edges.isEmpty():
            components = connected_components(cross_edges.union(components), staging)
        by_representative = components.withColumnRenamed("doc_id", "representative_id")
        component_id = F.coalesce("component_id", "representative_id").alias(
            "component_id"
        )
        assignments = join.members().join(
            by_representative, "representative_id", "left"
        )
        return materialize(assignments.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    documents: DataFrame, *, width: int = 5, threshold: float = 0.8, orders: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have `left_id` < `right_id` and `similarity`. A set is identified by its
    `representative_id`, the smallest id with that set. The second table maps each `doc_id` to it.
    """
    with StagingArea(documents.sparkSession) as staging:
        join = _PrefixJoin(documents, width, threshold, orders, staging)
        return materialize(join.verify(join.candidates_across(None))), materialize(
            join.members()
        )


class _PrefixJoin:
    """Candidate generation and verification over distinct sets bucketed by prefix token."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        orders: int,
        staging: StagingArea,
    ):
        if not 0 < threshold <= 1 or min(width, orders) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders be positive"
            )
        self._work, self._orders = staging, orders
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = select_text_columns(documents).filter(F.isnotnull("doc_id"))
        self._sets = ShingleSets.fit(self._texts, width, self._threshold)
        self._profiles = staging.table(self._sets.profiles(self._texts))
        self._members = staging.table(_group_identical_sets(self._profiles, staging))
        self._has_repeated_rows = not self._members.filter(F.col("rows") > 1).isEmpty()
        self._entries = self._bucket_entries()

    def members(self) -> DataFrame:
        """Return each document's `n_shingles` and `representative_id`."""
        return self._members.drop("rows")

    def pivot_candidates(self) -> DataFrame:
        """Pair each bucket's members with its pivot, the member with the fewest rarer tokens."""
        pivot = F.min(F.struct("position", "doc_id", "size", "signature")).alias(
            "pivot"
        )
        pivots = self._entries.groupBy("token").agg(pivot).select("token", "pivot.*")
        return self._plausible(
            self._entries, self._work.table(pivots), ["token"], F.lit(True)
        )

    def candidates_across(self, components: DataFrame | None) -> DataFrame:
        """Return candidate pairs that share a bucket and are not yet connected in `components`.

        Members of a bucket's largest component appear only on the index side of the join.
        """
        entries = self._entries.withColumn("component_id", F.col("doc_id"))
        if components is not None:
            labelled_entries = self._entries.join(components, "doc_id", "left")
            component_id = F.coalesce("component_id", "doc_id")
            entries = self._work.table(
                labelled_entries.withColumn("component_id", component_id)
            )
        mixed_buckets = (
            entries.groupBy("token", "component_id")
            .count()
            .groupBy("token")
            .agg(
                F.count("*").alias("components"),
                F.max_by("component_id", "count").alias("largest"),
                F.ceil(F.sum("count") / TILE_MEMBERS).alias("tiles"),
            )
            .filter(F.col("components") > 1)
        )
        entries = entries.join(self._work.table(mixed_buckets), "token")
        entries = entries.withColumn("seeks", F.col("component_id") != F.col("largest"))
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        probe_entries = entries.filter("seeks").withColumn("tile", all_tiles)
        index_entries = entries.withColumn(
            "tile", F.pmod(F.xxhash64("doc_id"), "tiles")
        )
        is_canonical_pair = ~F.col("b.seeks") | (
            F.col("a.component_id") < F.col("b.component_id")
        )
        return self._plausible(
            probe_entries, index_entries, ["token", "tile"], is_canonical_pair
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Apply every ordering's prefix filter, then keep pairs that meet the Jaccard threshold."""
        candidates = self._work.table(candidates)
        if candidates.isEmpty():
            return candidates.withColumn("similarity", F.lit(1.0))
        candidate_texts, _ = split_by_id_bitmap(
            self._texts, candidates, "left_id", "right_id"
        )
        candidate_texts = (
            candidate_texts.distinct() if self._has_repeated_rows else candidate_texts
        )
        doc_features = self._work.table(
            self._sets.with_prefixes(candidate_texts, self._orders)
        )

        def join_features(pairs: DataFrame, *columns: str) -> DataFrame:
            joined = pairs
            for side in ("left", "right"):
                side_features, _ = split_by_id_bitmap(
                    doc_features.select("doc_id", *columns), pairs, f"{side}_id"
                )
                names = (f"{side}_{name}" for name in ("id", *columns))
                joined = joined.join(side_features.toDF(*names), f"{side}_id")
            return joined

        def passes_prefix_filter(left: Column, right: Column) -> Column:
            # Overlap upper bound: a common token is in both prefixes or past the one that ends first.
            sizes = F.col("left_size"), F.col("right_size")
            max_suffix_size = F.greatest(
                sizes[0] - F.size(left), sizes[1] - F.size(right)
            )
            return self._links(
                F.size(F.array_intersect(left, right)) + max_suffix_size,
                sizes[0] + sizes[1],
            )

        filter_results = F.zip_with(
            "left_prefixes", "right_prefixes", passes_prefix_filter
        )
        filtered = join_features(candidates, "size", "prefixes").filter(
            F.array_min(filter_results)
        )
        filtered_pairs = self._work.table(filtered.select("left_id", "right_id"))
        overlap = F.col("common")
        union_size = F.col("united")
        return self._work.table(
            self._sets.overlaps(join_features(filtered_pairs, "text"))
            .filter(self._links(overlap, overlap + union_size))
            .select("left_id", "right_id", (overlap / union_size).alias("similarity"))
        )

    def _bucket_entries(self) -> DataFrame:
        """Return one row per bucket member, deduplicating buckets with identical membership."""
        duplicate_ids = self._members.filter(
            F.col("doc_id") != F.col("representative_id")
        ).select("doc_id")
        distinct_sets = self._work.table(
            join_with_prefilter(self._profiles, duplicate_ids, "left_anti")
        )
        postings = distinct_sets.select(
            "doc_id", F.posexplode("prefix").alias("position", "token")
        )
        buckets = self._work.table(
            postings.groupBy("token")
            .agg(F.count("*").alias("members"), F.sum(_member_hash()).alias("roster"))
            .filter(F.col("members") > 1)
            .groupBy("members", "roster")
            .agg(F.min("token").alias("token"))
            .select("token")
        )
        entries = postings.join(broadcast_if_small(buckets), "token")
        set_features = distinct_sets.select("doc_id", "size", "signature").distinct()
        return self._work.table(entries.join(set_features, "doc_id").distinct())

    def _plausible(
        self, a: DataFrame, b: DataFrame, keys: list[str], condition: Column
    ) -> DataFrame:
        """Join on `keys` and return distinct id pairs passing size, position and signature filters."""
        total_size = F.col("a.size") + F.col("b.size")
        max_overlap = F.expr("least(a.size - a.position, b.size - b.position)")
        hamming_distance = sum(
            F.expr(f"bit_count(a.signature[{word}] ^ b.signature[{word}])")
            for word in range(SIGNATURE_WORDS)
        )
        ids = F.col("a.doc_id"), F.col("b.doc_id")
        return (
            a.alias("a")
            .join(b.alias("b"), keys)
            .filter(
                condition & (ids[0] != ids[1]) & self._links(max_overlap, total_size)
            )
            .filter(
                self._links(F.shiftright(total_size - hamming_distance, 1), total_size)
            )
            .select(F.least(*ids).alias("left_id"), F.greatest(*ids).alias("right_id"))
            .distinct()
        )

    def _links(self, common: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        return (
            common * self._threshold.denominator
            >= (total_size - common) * self._threshold.numerator
        )


def _group_identical_sets(profiles: DataFrame, staging: StagingArea) -> DataFrame:
    """Return each document's `n_shingles`, row count and smallest id with the same non-empty set."""
    non_empty = profiles.filter(F.col("size") > 0)
    representatives = non_empty.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return (
        profiles.join(staging.table(representatives), "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("n_shingles"),
            F.min(F.coalesce("first_id", "doc_id")).alias("representative_id"),
            F.count("*").alias("rows"),
        )
    )


def _member_hash() -> Column:
    """Return a hash of `doc_id` that can be summed without overflow."""
    return F.xxhash64("doc_id").cast("decimal(20, 0)")
