"""Collect row and null counts as observed metrics of a job, without an extra scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    monotonically_increasing_id,
    size,
    when,
)

from haulcast.functions.values import quoted

# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class TableCounts:
    """A table's row count and per-column null counts."""

    rows: int
    nulls: dict[str, int]


class CountObserver:
    """Counts rows and nulls in ``df`` during the first action on ``watched``, which must scan it fully, exactly once."""

    def __init__(self, df: DataFrame):
        self._df, self._observation = df, Observation()
        self._figures = array(
            F.count("*"), *(F.count(quoted(name)) for name in df.columns)
        ).alias("figures")
        partition_start_ids = collect_list(
            when(col("_serial") % _IDS_PER_TASK == 0, col("_serial"))
        )
        has_rerun_tasks = (
            size(partition_start_ids) > size(array_distinct(partition_start_ids))
        ).alias("repeated")
        indexed_df = df.withColumn("_serial", monotonically_increasing_id())
        self.watched = indexed_df.observe(
            self._observation, self._figures, has_rerun_tasks
        ).drop("_serial")

    def counts(self) -> TableCounts:
        """Block until the action completes and return the observed counts.

        If a task was rerun because its shuffle output was lost, Spark double-counts its rows. Only in that case are
        the counts recomputed with a separate scan.
        """
        metrics = self._observation.get
        row_count, *non_null_counts = (
            self._df.agg(self._figures).first()[0]
            if metrics.get("repeated", True)
            else metrics["figures"]
        )
        return TableCounts(
            row_count,
            {
                name: row_count - count
                for name, count in zip(self._df.columns, non_null_counts)
            },
        )
