"""Model input signatures (column names and types) and schema validation against them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, expr, when, zip_with

from haulcast.functions.values import as_column, constant, quoted
from haulcast.operators.columns import require_columns
from haulcast.sources import files
from haulcast.sources.versions import VersionedFolder

# Maps each signature type to the narrower types that may be upcast to it.
_NARROWER_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "float": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
}


def infer_input_signature(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each of ``columns`` to its data type in ``df``."""
    require_columns(df, columns)
    dtypes = dict(df.dtypes)
    return {name: dtypes[name] for name in columns}


def save_signature(
    spark: SparkSession, signature: Mapping[str, str], folder: str
) -> None:
    """Save ``signature`` as the latest version in ``folder``."""
    with VersionedFolder(spark, folder).new_version() as path:
        files.write_text(
            spark, f"{path}/inputs.json", json.dumps(dict(signature), indent=2)
        )


def load_signature(spark: SparkSession, folder: str) -> dict[str, str]:
    """Load the latest signature version from ``folder``."""
    return json.loads(
        files.read_text(spark, f"{VersionedFolder(spark, folder).latest()}/inputs.json")
    )


def conform_to_signature(df: DataFrame, signature: Mapping[str, str]) -> DataFrame:
    """Upcast the input columns to their signature types. Raise an error naming any missing or incompatible columns."""
    actual_types = infer_input_signature(df, list(signature))
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in signature.items()
        if actual_types[name] not in (dtype, *_NARROWER_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise ValueError(f"wrongly typed inputs: {'; '.join(mismatches)}")
    casts = {
        name: as_column(name).cast(dtype)
        for name, dtype in signature.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def missing_inputs(signature: Mapping[str, str], finite_only: bool) -> Column:
    """Return the sorted names of each row's null or NaN inputs. With ``finite_only``, infinite values also count."""
    names = sorted(signature)
    flags = expr(
        f"array({', '.join(_is_missing_sql(name, signature[name], finite_only) for name in names)})"
    )
    return array_compact(
        zip_with(
            flags, constant(names, "array<string>"), lambda flag, name: when(flag, name)
        )
    )


def check_inputs(df: DataFrame, signature: Mapping[str, str]) -> DataFrame:
    """Conform ``df`` to the signature and add ``n_missing``, ``missing_inputs`` (comma-separated) and ``can_score``."""
    return (
        conform_to_signature(df, signature)
        .withColumn("_missing", missing_inputs(signature, finite_only=True))
        .selectExpr(
            *map(quoted, df.columns),
            "size(_missing) AS n_missing",
            "array_join(_missing, ',') AS missing_inputs",
            "size(_missing) = 0 AS can_score",
        )
    )


def _is_missing_sql(name: str, dtype: str, finite_only: bool) -> str:
    if dtype not in ("float", "double"):
        return f"({quoted(name)} IS NULL)"
    # Spark orders NaN above infinity, so one comparison is enough.
    return f"coalesce(abs({quoted(name)}) >= double('{'Infinity' if finite_only else 'NaN'}'), true)"
