"""Jobs that report on past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcast.ml.tracking import RunLog, best_runs, compare_runs
from haulcast.runtime import resolve_output_dir
from haulcast.sources.tables import read_table


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each run's classification reports to the persisted metrics table and return that table."""
    run_log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/run_log")
    run_log.log_metrics(read_table(spark, data_dir, "model_runs"))
    return run_log.metrics()


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all runs by duration, parameters and accuracy on each split."""
    return compare_runs(read_table(spark, data_dir, "model_runs"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest validation accuracy in each training session."""
    return best_runs(read_table(spark, data_dir, "model_runs"))
