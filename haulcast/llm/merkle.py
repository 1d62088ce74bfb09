"""Merkle manifest for a dataset: a single root hash over all rows and a short inclusion proof for each row.

Digests are lowercase hex SHA-256, and a parent is the digest of its children's concatenated digests. Each tree level
is one table. Siblings are read with ``lag`` and ``lead`` over a window of a few sibling sets, so no task has to hold
an entire group, however large. Proofs are then propagated down from the root, and the part that siblings share is
shuffled once per sibling set.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
    when,
)

from haulcast.functions.values import as_column, constant
from haulcast.llm.frames import store
from haulcast.runtime import collect_bounded
from haulcast.sources import files
from haulcast.sources.versions import VersionedFolder

RUNS_PER_WINDOW = 8
MAX_SORTED_PARTS = 1_000_000

_TIERS = ("below", "above")
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the digest of ``fields``, each encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    return _sha256_concat(
        *(
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Each step holds the siblings ``before`` and ``after`` a node."""
    return aggregate(
        proof,
        as_column(leaf),
        lambda node, step: _sha256_concat(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the digest of all siblings in a proof, ordered from leaf to root and from left to right."""
    return _sha256_concat(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


@dataclass(frozen=True)
class MerkleScheme:
    """Merkle tree configuration: the ``fields`` hashed into each leaf and the number of children per parent.

    Leaves are grouped by ``group_col`` and sorted by ``id_col``. While a level has multiple nodes, every ``arity``
    consecutive nodes are hashed into a parent, as is any shorter remainder. The final node is the group's subroot.
    The subroots, sorted by group, are combined into the root in the same way. Changing one group therefore does
    not affect the subroots of other groups.

    Edge cases: null and empty fields hash differently, and text is never truncated. Null groups and null ids sort
    first. Ties on id are broken by leaf digest, and each duplicate row gets its own leaf. An empty table has no
    root and no proofs. Other columns are ignored.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_col: str = "lang"
    id_col: str = "doc_id"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("arity must be at least 2")

    def build(self, docs: DataFrame) -> Manifest:
        """Build the tree with a single scan of ``docs``, materializing every level in the shared folder."""
        hashed = docs.select(
            as_column(self.group_col).alias("group"), *self.id_and_leaf()
        )
        # A unique tiebreaker lets the sort split even identical rows across tasks.
        ranked = _ranked(
            store(hashed.withColumn("serial", monotonically_increasing_id()))
        )
        trees = store(
            ranked.groupBy("group").agg(
                F.min("position").alias("tree"), count("*").alias("size")
            )
        )
        leaves = ranked.join(
            trees.withColumnRenamed("group", "own"), expr("`group` <=> own")
        )
        lower_levels = self._levels(
            leaves.selectExpr(
                "tree", "position - tree AS position", "size", "leaf AS digest", "id"
            )
        )

        subroots = _ranked(lower_levels[-1].selectExpr("tree AS subtree", "digest"))
        upper_levels = self._levels(
            subroots.selectExpr("0L AS tree", "*", f"{trees.count()}L AS size")
        )
        root_row = upper_levels[-1].first()
        return Manifest(
            self, root_row and root_row["digest"], trees, lower_levels, upper_levels
        )

    def id_and_leaf(self) -> tuple[Column, Column]:
        """Return the ``id`` and ``leaf`` digest column expressions."""
        return as_column(self.id_col).alias("id"), leaf_digest(self.fields).alias(
            "leaf"
        )

    def with_siblings(self, nodes: DataFrame) -> DataFrame:
        """Add the sibling digests ``before`` and ``after`` each node, and its window partition key, ``stretch``."""
        child_idx = col("position") % self.arity
        num_children = least(
            lit(self.arity), col("size") - (col("position") - child_idx)
        )
        window = Window.partitionBy("tree", "stretch").orderBy("position")
        offsets = range(1, self.arity)
        before = (
            when(child_idx >= offset, lag("digest", offset).over(window))
            for offset in reversed(offsets)
        )
        after = (
            when(child_idx + offset < num_children, lead("digest", offset).over(window))
            for offset in offsets
        )
        keyed = nodes.withColumn(
            "stretch", expr(f"position DIV {self.arity * RUNS_PER_WINDOW}")
        )
        return keyed.withColumns(
            {"before": concat_ws("", *before), "after": concat_ws("", *after)}
        )

    def _levels(self, nodes: DataFrame) -> list[DataFrame]:
        """Build levels from ``nodes`` up to one node per ``tree``. Nodes have a ``position`` and a level ``size``."""
        levels = [store(nodes)]
        max_size = levels[0].agg(F.max("size")).first()[0] or 0
        while max_size > 1:
            first_children = self.with_siblings(levels[-1]).filter(
                f"position % {self.arity} = 0"
            )
            # A tree already reduced to one node carries its digest to the next level unchanged.
            digest = when(
                col("size") > 1, _sha256_concat("before", "digest", "after")
            ).otherwise(col("digest"))
            parent_exprs = (
                f"position DIV {self.arity} AS position",
                f"(size - 1) DIV {self.arity} + 1 AS size",
            )
            levels.append(
                store(
                    first_children.select(
                        "tree", *map(expr, parent_exprs), digest.alias("digest")
                    )
                )
            )
            max_size = -(-max_size // self.arity)
        return levels


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` and the materialized tree levels ``below`` and ``above`` the subroots."""

    scheme: MerkleScheme
    root: str | None
    trees: DataFrame
    below: Sequence[DataFrame]
    above: Sequence[DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the latest manifest saved to ``folder``."""
        path = VersionedFolder(spark, folder).latest()
        metadata = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        below, above = (
            [
                spark.read.parquet(f"{path}/{tier}/{height}")
                for height in range(metadata[tier])
            ]
            for tier in _TIERS
        )
        return cls(
            MerkleScheme(**metadata["scheme"]),
            metadata["root"],
            spark.read.parquet(f"{path}/trees"),
            below,
            above,
        )

    def save(self, folder: str) -> None:
        """Save this manifest as the latest version in ``folder``, so that copies of the data can be verified later."""
        spark = self.trees.sparkSession
        metadata = {"scheme": asdict(self.scheme), "root": self.root}
        with VersionedFolder(spark, folder).new_version() as path:
            self.trees.write.parquet(f"{path}/trees")
            for tier, levels in zip(_TIERS, (self.below, self.above)):
                metadata[tier] = len(levels)
                for height, level in enumerate(levels):
                    level.write.parquet(f"{path}/{tier}/{height}")
            files.write_text(
                spark, f"{path}/manifest.json", json.dumps(metadata, indent=2)
            )

    def subroots(self) -> DataFrame:
        """Return each group's ``n_rows`` and ``subroot``. Compare across manifests to find which groups changed."""
        group_roots = self.trees.join(self.below[-1].select("tree", "digest"), "tree")
        return group_roots.select("group", "size", "digest").toDF(
            self.scheme.group_col, "n_rows", "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's id, ``leaf``, ``subroot``, ``root`` and ``proof``.

        These columns are sufficient to check a row with ``compute_root_from_proof``.
        """
        return self._proven(self.below[0])

    def verify(self, received: DataFrame) -> DataFrame:
        """Return ``proofs`` with the root recomputed from each received row (``folded_root``) and a ``verified`` flag.

        Each manifest row is matched to an identical received row, or failing that to a modified row with the same
        id (the one with the smallest leaf digest if there are several). If neither exists, ``folded_root`` is null.
        Remaining received rows that are not in the manifest are appended with only their id. Only rows received
        unchanged are marked as verified.
        """
        leaves = self.below[0]
        received_leaves = store(received.select(*self.scheme.id_and_leaf()).distinct())
        modified = store(
            received_leaves.join(
                leaves.select(col("digest").alias("leaf")).distinct(), "leaf", "anti"
            )
        )
        fallback_leaves = store(
            modified.groupBy("id").agg(F.min("leaf")).toDF("altered_id", "stand_in")
        )
        matched = store(
            leaves.join(received_leaves.select("leaf"), expr("digest = leaf"), "left")
            .join(fallback_leaves, expr("id <=> altered_id"), "left")
            .select(*leaves.columns, coalesce("leaf", "stand_in").alias("received"))
        )
        recomputed = self._proven(
            matched, compute_root_from_proof("received", "proof").alias("folded_root")
        )
        unmatched = modified.join(
            matched.select(col("received").alias("leaf")).distinct(), "leaf", "anti"
        )
        rows = recomputed.unionByName(
            unmatched.select(col("id").alias(self.scheme.id_col)),
            allowMissingColumns=True,
        )
        return rows.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def _proven(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        paths = self.above[-1].withColumn("proof", expr(_EMPTY_PROOF_SQL))
        for level in reversed(self.above[:-1]):
            paths = self._handed_down(paths.select("tree", "position", "proof"), level)
        paths = paths.selectExpr(
            "subtree AS tree", "0L AS position", "digest AS subroot", "proof"
        )
        for level in (*reversed(self.below[1:-1]), leaves):
            paths = self._handed_down(
                paths.select("tree", "position", "subroot", "proof"), level
            )
        leaf_cols = col("id").alias(self.scheme.id_col), col("digest").alias("leaf")
        return paths.select(
            *leaf_cols,
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )

    def _handed_down(self, parents: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join each node to its parent's columns and prepend the node's siblings to the ``proof``."""
        arity = self.scheme.arity
        child_keys = {
            "stretch": expr(f"position DIV {RUNS_PER_WINDOW}"),
            "first_child": col("position") * arity,
        }
        keyed_parents = parents.withColumns(child_keys).drop("position")
        extended_proof = concat(array(struct("before", "after")), "proof")
        return (
            # Join on the window's partition keys to avoid shuffling the siblings again.
            self.scheme.with_siblings(nodes)
            .join(keyed_parents.hint("merge"), ["tree", "stretch"])
            .filter(f"position >= first_child AND position < first_child + {arity}")
            .withColumn(
                "proof", when(col("size") > 1, extended_proof).otherwise(col("proof"))
            )
        )


def _sha256_concat(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def _ranked(df: DataFrame) -> DataFrame:
    """Add a zero-based global ``position``, ordered by all columns. The columns must uniquely identify each row."""
    ordered = store(
        df.orderBy(*df.columns).withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    counts = collect_bounded(
        ordered.groupBy(partition_id).count(), MAX_SORTED_PARTS, "sorted parts"
    )
    sizes = dict(zip(*(column.to_pylist() for column in counts.columns)))
    offsets = constant(
        [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))],
        "array<long>",
    )
    return ordered.withColumn(
        "position", offsets[partition_id] + col("position") % 2**_ROW_BITS
    )
