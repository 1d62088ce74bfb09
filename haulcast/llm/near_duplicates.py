"""Near-duplicate document detection: a Hamming join on MinHash signatures, verified against full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
)

from haulcast.functions.values import as_column
from haulcast.llm.frames import (
    document_key,
    bitmap_filtered_join,
    lookup_documents,
    store,
    materialize_with_cleanup,
)
from haulcast.llm.jaccard import JaccardVerifier
from haulcast.llm.linking import (
    build_candidate_blocks,
    find_linked_components,
    find_shared_buckets,
)
from haulcast.llm.minhash import MultiIndex, compute_shingle_sets
from haulcast.llm.texts import to_list_array, map_texts, matrix_to_list_array
from haulcast.operators.dedupe import keep_first


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose ``shingle_words``-word shingle sets have a Jaccard index of at least ``similarity``.

    Text is split on ASCII whitespace, and A to Z is lowercased. Every match is verified against the full shingle
    sets. The join finds all pairs within the signature's Hamming radius. A pair exactly at ``similarity`` falls
    outside that radius with probability at most ``miss_rate``; more similar pairs are missed far less often.

    Edge cases: null or blank texts have no shingles and never match. A text shorter than one shingle forms a
    single shingle. Long texts are not truncated. Duplicate rows are treated like any other duplicates. A null id
    is never the component id of a group that has a non-null id. Empty input gives an empty result, and other
    columns are ignored.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4
    id_col: str = "doc_id"
    text_col: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag."""
        canonical_id = col("first.id")
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._grouped(docs)
        ).select(
            col("doc.id").alias(self.id_col),
            "n_shingles",
            canonical_id.alias("component_id"),
            canonical_id.eqNullSafe(col("doc.id")).alias("kept"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest id in each group, with all its columns."""
        canonical_keys = materialize_with_cleanup(
            docs.sparkSession,
            lambda: self._grouped(docs).filter("doc = first").select("doc"),
        )
        return lookup_documents(
            docs, document_key(self.id_col, self.text_col), canonical_keys.distinct()
        ).select("row.*")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc, n_shingles, first)``, where ``first`` is the key of the group's canonical document."""
        index = MultiIndex.for_similarity(self.similarity, self.miss_rate)
        texts = docs.select(
            document_key(self.id_col, self.text_col),
            as_column(self.text_col).alias("text"),
        )
        schema = "n_shingles long, digest binary, sketch array<long>"
        signatures = store(
            map_texts(texts, "text", ["doc"], partial(self._sign, index), schema)
        )

        # Deduplicate identical shingle sets so that each enters the similarity join only once.
        min_doc = min_by("doc", struct(isnull("doc.id"), "doc"))
        unique_signatures = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "sketch", "n_shingles")
            .agg(min_doc.alias("doc"))
        )
        items = store(unique_signatures.withColumn("id", monotonically_increasing_id()))
        bucket_members = find_shared_buckets(
            items.select("id", "sketch"), index.entries
        )

        candidates = store(items.join(bucket_members.select("id").distinct(), "id"))
        candidate_texts = keep_first(
            bitmap_filtered_join(texts, candidates.select("doc", "id"), "doc"),
            ["doc"],
            ["id"],
        )
        shingle_sets = store(
            map_texts(
                candidate_texts, "text", ["id"], self._full_sets, "shingles array<long>"
            )
        )
        linked = candidates.join(
            self._linked(candidates, bucket_members, shingle_sets, index), "id"
        )

        canonical_by_component = store(
            linked.groupBy("component").agg(min_doc.alias("first"))
        )
        reassigned = linked.join(canonical_by_component, "component").select(
            "digest", "first"
        )
        canonical_doc = coalesce("first", "doc").alias("first")
        canonical_by_digest = store(
            items.join(reassigned, "digest", "left").select("digest", canonical_doc)
        )
        return signatures.join(canonical_by_digest, "digest", "left").select(
            "doc", "n_shingles", canonical_doc
        )

    def _linked(
        self,
        candidates: DataFrame,
        bucket_members: DataFrame,
        shingle_sets: DataFrame,
        index: MultiIndex,
    ) -> DataFrame:
        """Return ``(id, component)`` for the linked candidates.

        Shared boilerplate puts many documents in the same buckets. Shingles unique to one candidate (counted in
        ``own``) cannot be in any intersection, so they give an upper bound on its similarity. This prunes most
        such documents before comparison, and ranks bucket members by how likely they are to match the rest.
        """
        threshold = Fraction(self.similarity).limit_denominator()
        by_shingle = shingle_sets.select(
            "id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        id_ranges = by_shingle.agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
        unique_counts = (
            id_ranges.filter("id = last_id").groupBy("id").agg(count("*").alias("own"))
        )
        candidate_stats = (
            candidates.select("id", "sketch", "n_shingles")
            .join(unique_counts, "id", "left")
            .fillna(0, "own")
        )
        can_reach_threshold = f"(n_shingles - own) * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        items = store(candidate_stats.filter(can_reach_threshold))
        ranked = store(
            bucket_members.join(
                items.selectExpr("id", "own / n_shingles AS rank"), "id"
            )
        )
        return find_linked_components(
            build_candidate_blocks(ranked, hops=2),
            JaccardVerifier(items, shingle_sets, index, threshold),
        )

    def _sign(self, index: MultiIndex, texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            matrix_to_list_array(index.sign(shingle_sets)),
        )

    def _full_sets(self, texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        return (
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                np.fromiter(map(len, shingle_sets), np.int64),
            ),
        )
