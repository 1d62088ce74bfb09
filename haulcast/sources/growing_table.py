"""An append-only table whose statistics are updated incrementally from each new batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.operators.columns import require_columns
from haulcast.operators.running_stats import SUMMARY_SCHEMA, RunningStatistics
from haulcast.sources import files
from haulcast.sources.versions import VersionedFolder, read_appended, read_parts

_COVERS = "_COVERS"


class IncrementalTable:
    """Numbered batches stored under ``<store>/<name>/<version>``, with running statistics for ``measures``.

    An append has three steps: write the batch, merge its summary into the previous one, and publish the
    statistics. Each step commits a version under the batch ID, visible only once complete. Retrying an append
    after a failure therefore runs only the missing steps, and no row is lost or double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        name: str,
        schema: StructType,
        measures: Sequence[str],
        version: int = 1,
        rank_error: float = 0.001,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.root = f"{store.rstrip('/')}/{name}/{version}"
        self._running = RunningStatistics(measures, rank_error)
        self._covers = f"{', '.join(measures)} within {rank_error}"
        self._pieces, self._summaries, self._statistics = (
            VersionedFolder(spark, f"{self.root}/{subdir}")
            for subdir in ("pieces", "summaries", "statistics")
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, by default under the next ID. An already committed ``batch_id`` is not written again."""
        batch_paths = self._pieces.versions()
        latest_id = max(batch_paths, default=-1)
        batch_id = latest_id + 1 if batch_id is None else batch_id
        if batch_id not in batch_paths:
            if batch_id < latest_id:
                raise ValueError(f"piece {batch_id} cannot follow piece {latest_id}")
            require_columns(df, self.schema.names)
            with self._pieces.new_version(batch_id) as path:
                df.to(self.schema).write.parquet(path)
            batch_paths[batch_id] = path
        self._catch_up(batch_paths)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return read_appended(self._pieces, self.schema)

    def statistics(self, piece: int | None = None) -> DataFrame:
        """Return the stored statistics for each measure, as of batch ID ``piece`` (default: latest)."""
        published = self._statistics.versions()
        if not published:
            return self._running.report(read_parts(self.spark, [], SUMMARY_SCHEMA))
        return self.spark.read.parquet(
            published[max(published) if piece is None else piece]
        )

    def _catch_up(self, batch_paths: dict[int, str]) -> None:
        summaries = self._summaries.versions()
        latest_id = max(batch_paths)
        prev_paths = list(summaries.values())[-1:]
        if (
            prev_paths
            and (
                stored_config := files.read_text(
                    self.spark, f"{prev_paths[0]}/{_COVERS}"
                )
            )
            != self._covers
        ):
            raise ValueError(
                f"{self.root} keeps statistics of {stored_config}; create a new version instead"
            )
        if latest_id not in summaries:
            new_paths = [
                path
                for batch_id, path in batch_paths.items()
                if batch_id > max(summaries, default=-1)
            ]
            new_df = read_parts(self.spark, new_paths, self.schema)
            prev_summary_df = read_parts(self.spark, prev_paths, SUMMARY_SCHEMA)
            with self._summaries.new_version(latest_id) as path:
                self._running.summarize(new_df, prev_summary_df).write.parquet(path)
                files.write_text(self.spark, f"{path}/{_COVERS}", self._covers)
            summaries[latest_id] = path
        if latest_id not in self._statistics.versions():
            with self._statistics.new_version(latest_id) as path:
                self._running.report(
                    read_parts(self.spark, [summaries[latest_id]], SUMMARY_SCHEMA)
                ).write.parquet(path)
