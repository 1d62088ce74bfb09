"""Mine (anchor, positive, hard negative) triplets for contrastive training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from haulcast.functions.values import as_column
from haulcast.llm.frames import store
from haulcast.llm.sorted_lists import SortedLists, ScoreRanges
from haulcast.llm.texts import segment_ids, segment_positions
from haulcast.llm.vectors import LONG, to_matrix, is_finite
from haulcast.operators.shards import ShardQueryFn, query_shards


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines exact positives and negatives among integer vectors, scored by their inner product with an anchor.

    An anchor's positives are the top ``positives`` other rows with the same label. Each positive is paired with the
    top ``negatives`` rows with a different label that score between ``lowest_share`` and ``highest_share`` times the
    positive's score, inclusive. The upper bound excludes rows that are probably mislabelled, and the lower bound
    excludes easy negatives. Candidates are hash-partitioned into shards of about ``shard_rows``, regardless of label
    skew, and each shard is searched with the threshold algorithm. The shard size never affects the result.

    Edge cases: a row is ignored if its id, label or vector is null or the vector contains a null. Zero vectors are
    included. Only vectors of the same dimension are compared. A positive with a score below 0 has no negatives, and
    inner products that overflow 64 bits are clamped to the long range. Rows with the same id, label and vector are
    deduplicated, rows with the anchor's id are excluded, and ties are broken by the smaller id. Empty input gives
    empty output, and other columns are ignored.
    """

    positives: int = 5
    negatives: int = 3
    lowest_share: float = 0.5
    highest_share: float = 0.95
    shard_rows: int = 16_384
    id_col: str = "vec_id"
    label_col: str = "label"
    vector_col: str = "embedding"

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.shard_rows) < 1:
            raise ValueError("positives, negatives and shard_rows must be at least 1")
        if not 0 <= self.lowest_share <= self.highest_share <= 1:
            raise ValueError("the shares must rise from 0 through 1")

    def mine(self, vectors: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank)``.

        ``rank`` orders the negatives of a positive and ``positive_rank`` the positives of an anchor. Both start at 1.
        """
        rows = store(self._usable(vectors))
        queries = store(
            self._usable(anchors).withColumn("anchor", monotonically_increasing_id())
        )

        unbounded_range = array(
            struct(lit(LONG.min).alias("low"), lit(LONG.max).alias("high"))
        )
        positive_hits = self._best(
            rows,
            queries.withColumn("windows", unbounded_range),
            self.positives,
            same_label=True,
        )
        positive_cols = (
            "rank - 1 AS slot",
            "id AS positive_id",
            "score AS positive_score",
        )
        positives = store(positive_hits.selectExpr("anchor", *positive_cols))

        score_range = struct("slot", *self._window(col("positive_score")))
        score_ranges = positives.groupBy("anchor").agg(
            sort_array(collect_list(score_range)).alias("windows")
        )
        negatives = self._best(
            rows, queries.join(score_ranges, "anchor"), self.negatives, same_label=False
        )
        return negatives.join(positives, ["anchor", "slot"]).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
            "slot + 1 AS positive_rank",
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        rows = df.select(
            as_column(self.id_col).cast("long").alias("id"),
            as_column(self.label_col).cast("string").alias("label"),
            as_column(self.vector_col).alias("vector"),
        )
        rows = rows.filter(
            isnotnull("id") & isnotnull("label") & is_finite(col("vector"))
        )
        return rows.selectExpr(
            "id",
            "label",
            "CAST(vector AS array<long>) AS vector",
            "size(vector) AS dim",
        ).distinct()

    def _window(self, score: Column) -> tuple[Column, Column]:
        """Return the inclusive score bounds for a positive's negatives. Decimal arithmetic keeps both exact."""
        low, high = (
            score * lit(Decimal(str(ratio)))
            for ratio in (self.lowest_share, self.highest_share)
        )
        return ceil(low).cast("long").alias("low"), floor(high).cast("long").alias(
            "high"
        )

    def _best(
        self, rows: DataFrame, queries: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows, with ``id``, ``score`` and ``rank``, per ``slot`` in an anchor's ``windows``."""
        pool_keys = ["dim", "label"] if same_label else ["dim"]
        shard_counts = rows.groupBy(*pool_keys).agg(
            ceil(count("*") / self.shard_rows).alias("shards")
        )
        shard_counts = store(
            shard_counts.withColumn("pool", monotonically_increasing_id())
        )
        sharded = rows.join(shard_counts, pool_keys).withColumn(
            "shard", pmod(xxhash64("id", "vector"), "shards")
        )
        shard_queries = queries.join(shard_counts, pool_keys).withColumn(
            "shard", expr("explode(sequence(0L, shards - 1))")
        )
        hits = query_shards(
            sharded.drop("dim", "shards"),
            shard_queries.drop("dim", "shards"),
            ["pool", "shard"],
            partial(_open_shard, k=k, same_label=same_label),
            "anchor long, anchor_id long, slot int, id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("anchor", "slot").orderBy(desc("score"), "id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _open_shard(rows: pa.Table, k: int, same_label: bool) -> ShardQueryFn:
    index = SortedLists(rows["id"].to_numpy(), to_matrix(rows["vector"]))
    labels = rows["label"].combine_chunks().dictionary_encode()

    def search_batch(anchors: pa.Table) -> Sequence[np.ndarray]:
        ids = anchors["id"].to_numpy()
        anchor_labels = pc.index_in(anchors["label"], labels.dictionary).fill_null(-1)
        label_matches = labels.indices.to_numpy()[:, None] == anchor_labels.to_numpy()
        candidate_mask = (label_matches == same_label) & (index.ids[:, None] != ids)
        counts = pc.list_value_length(anchors["windows"]).to_numpy()
        bounds = pc.list_flatten(anchors["windows"])
        score_ranges = ScoreRanges(
            segment_ids(counts),
            *(pc.struct_field(bounds, field).to_numpy() for field in ("low", "high")),
        )
        top_k, _ = index.search(
            to_matrix(anchors["vector"]), score_ranges, candidate_mask, k
        )
        range_idx = np.nonzero(top_k.filled)[0]
        anchor_idx = score_ranges.anchor[range_idx]
        slot = segment_positions(counts)[range_idx]
        return (
            anchors["anchor"].to_numpy()[anchor_idx],
            ids[anchor_idx],
            slot,
            top_k.ids[top_k.filled],
            top_k.scores[top_k.filled],
        )

    return search_batch
