"""Read and write CSV with a header in the RFC 4180 dialect, so that special characters round-trip."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.functions.values import quoted
from haulcast.operators.columns import nan_to_null
from haulcast.operators.numbering import add_row_number
from haulcast.sources import files

ROW_INDEX = "row_index"
# Multiline CSV files are not splittable, so cap the number of rows per file.
MAX_ROWS_PER_FILE = 2_000_000

_EXPORT_MARKER = "_EXPORT"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files. Empty fields and NaN become null, and a malformed record fails the job.

    Without a ``schema`` the types are inferred, which costs an extra pass. ``multiline`` allows
    line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", multiLine=multiline)
    if schema is None:
        return nan_to_null(reader.csv(path, inferSchema=True))
    return nan_to_null(reader.csv(path, schema=schema, enforceSchema=False))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Null, NaN and empty strings are all written as empty fields."""
    nan_to_null(df).write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def export_csv(
    df: DataFrame, output_dir: str, name: str, index_by: Sequence[str] = ()
) -> DataFrame:
    """Export ``df`` as CSV to ``<output_dir>/<name>`` and return the rows read back.

    A previous export is replaced only once the new one is complete, and is archived under ``_replaced``. Raises
    if the directory exists but is not an export. With ``index_by``, those columns are replaced by a leading
    zero-based ``row_index`` that follows their sort order.
    """
    spark = df.sparkSession
    export_dir = f"{output_dir}/{name}"
    run_id = f"{name}-{uuid.uuid4().hex}"
    already_exists = files.exists(spark, export_dir)
    if already_exists and not files.exists(spark, f"{export_dir}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{export_dir} exists and is not an export")
    if index_by:
        data_columns = [
            quoted(column) for column in df.columns if column not in index_by
        ]
        df = add_row_number(df, index_by, ROW_INDEX).select(ROW_INDEX, *data_columns)
    write_csv(df, f"{output_dir}/_{run_id}")
    files.write_text(spark, f"{output_dir}/_{run_id}/{_EXPORT_MARKER}", "")
    if already_exists:
        files.move(spark, export_dir, f"{output_dir}/_replaced/{run_id}")
    files.move(spark, f"{output_dir}/_{run_id}", export_dir)
    return read_csv(spark, export_dir, df.schema, multiline=True)
