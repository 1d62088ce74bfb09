"""Spark jobs for the carrier's data.

Each job takes a SparkSession and the directory containing the Parquet tables, and returns a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A module's companion ``<module>_sql`` defines equivalent DuckDB SQL queries,
which the tests use to verify the results.
"""
