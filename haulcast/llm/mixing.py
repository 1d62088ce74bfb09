"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989)."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from haulcast.functions.values import as_column
from haulcast.llm.frames import document_key, lookup_documents, store
from haulcast.runtime import collect_bounded, get_shuffle_partitions, small_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
RANGES_PER_TASK = 8

Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``schedule`` has one row per occurrence of a document in the mix: its key ``doc``, ``size``, ``epoch``, virtual
    ``finish`` time, and ``position`` (its word offset in the mix). ``sizes`` has one row per document.
    """

    docs: DataFrame
    key: Column
    id_col: str
    sizes: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        sampled_words = self.schedule.groupBy("doc").agg(F.sum("size").alias("taken"))
        taken = coalesce("taken", lit(0)).alias("taken")
        return self.sizes.join(sampled_words, "doc", "left").select(
            col("doc.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            taken,
            "source",
        )

    def documents(self, in_order: bool = True) -> DataFrame:
        """Return the full input rows in the mix, once per occurrence. ``in_order`` costs an extra shuffle."""
        rows = lookup_documents(
            self.docs, self.key, self.schedule.select("doc", "position")
        )
        return (rows.orderBy("position") if in_order else rows).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixResult:
    """Sample ``budget_share`` of all words in proportion to the source weights, in at most ``max_epochs`` passes.

    ``weights`` is a mapping from source to weight, or a function that builds one from the list of sources (sorted,
    nulls last). Each source queues its documents in a random order determined by ``seed`` and epoch. A document's
    virtual finish time is its source's cumulative word count divided by the source's target. The queues are merged
    by finish time and truncated at the budget, so every prefix of the mix also has the target proportions, to
    within one document per source.

    Edge cases: null is treated as a regular source, and sources without a weight are excluded. Null texts and texts
    with no words have size 0 and are never sampled. Documents are never truncated. Rows are deduplicated by id,
    text and source. Ties are broken by source order. An empty table produces an empty mix, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    key = document_key(id_col, text_col, source_col)
    size = coalesce(regexp_count(as_column(text_col), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_sizes = store(
        docs.select(
            key,
            as_column(source_col).cast("string").alias("source"),
            size.alias("size"),
        ).distinct()
    )
    by_source = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("total"), F.max("size").alias("largest")
    )
    source_stats = (
        collect_bounded(by_source, MAX_SOURCES, "sources").sort_by("source").to_pydict()
    )

    names = source_stats["source"]
    totals = source_stats["total"]
    weight_map = weights(names) if callable(weights) else weights
    budget = Fraction(str(budget_share)) * sum(totals)
    targets = allocate_capped_budget(
        budget,
        [weight_map.get(name, 0) for name in names],
        [max_epochs * n for n in totals],
    )
    rows = zip(names, range(len(names)), totals, map(float, targets))
    sources = small_table(
        spark, rows, "name string, queue int, source_size long, target double"
    )
    sizes = doc_sizes.join(broadcast(sources), expr("source <=> name")).drop("name")
    schedule = _build_schedule(
        sizes, math.floor(sum(targets)), sum(source_stats["largest"]), max_epochs, seed
    )
    return MixResult(docs, key, id_col, sizes, store(schedule))


def allocate_capped_budget(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap among the rest until no cap is exceeded."""
    exact_weights = list(map(Fraction, weights))
    targets = [Fraction(0)] * len(caps)
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("weights must not be negative")
    remaining_weight = sum(exact_weights)
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * exact_weights[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def _build_schedule(
    sizes: DataFrame, budget: int, slack: int, max_epochs: int, seed: int
) -> DataFrame:
    """Order documents by virtual finish time and truncate the result at ``budget`` words.

    ``slack`` is the sum of each source's largest document size. It bounds the total shortfall at virtual time 1, and
    therefore how far a source can exceed its target afterwards.
    """
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(sizes.sparkSession)
    max_words = col("target") + slack
    epochs = least(ceil(max_words / col("source_size")), lit(max_epochs)).cast("int")
    random_key = shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc"), 20) / 2.0**44
    queued = (
        sizes.filter("size > 0 AND target > 0")
        .select(
            "doc",
            "size",
            "queue",
            "target",
            explode(sequence(lit(0), epochs - 1)).alias("epoch"),
        )
        .withColumn("turn", col("epoch") + random_key)
    )
    with_totals = _add_running_total(
        queued, ["queue"], floor(col("turn") * num_ranges), ["turn", "doc"]
    )
    with_finish = with_totals.filter(col("total") <= max_words).withColumn(
        "finish", col("total") / col("target")
    )
    with_finish = store(with_finish.select("doc", "size", "queue", "epoch", "finish"))
    merged = _add_running_total(
        with_finish,
        [],
        floor(-num_ranges / (1 + col("finish"))),
        ["finish", "queue", "epoch", "doc"],
    )
    selected = merged.filter(col("total") <= budget)
    return selected.selectExpr(
        "doc", "size", "epoch", "finish", "total - size AS position"
    )


def _add_running_total(
    df: DataFrame, group_cols: list[str], key_range: Column, order_cols: list[str]
) -> DataFrame:
    """Add ``total``, the running sum of ``size`` per group, ordered by ``order_cols``.

    ``key_range`` must be non-decreasing in that order. Ranges are sorted in parallel and offset by the sum of the
    preceding ranges, so no task processes a whole group, only one subtotal for each of its ranges.
    """
    with_range = df.withColumn("key_range", key_range)
    keys = [*group_cols, "key_range"]
    subtotals = with_range.groupBy(*keys).agg(F.sum("size").alias("words"))
    range_offset = F.sum("words").over(
        Window.partitionBy(*group_cols).orderBy("key_range")
    ) - col("words")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offset = with_range.join(
        subtotals.select(*keys, range_offset.alias("before")), keys
    )
    return with_offset.select(
        *df.columns, (col("before") + F.sum("size").over(window)).alias("total")
    )
