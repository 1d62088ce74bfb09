"""Label and one-hot encoding of categorical columns. Values are matched exactly and indexed in code point order."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from haulcast.functions.values import as_column, constant, quoted
from haulcast.operators.columns import get_numeric_columns
from haulcast.operators.joins import equi_join
from haulcast.operators.numbering import add_row_number
from haulcast.runtime import collect_bounded, materialize, small_table
from haulcast.sources import files

# Maximum number of values collected to the driver to build column or coefficient names.
MAX_VALUES = 10_000_000
# Vocabularies up to this size are inlined as literals. Larger ones stay in a lookup table and are joined.
MAX_LITERAL_VALUES = 1000

# Maps each column to its sorted distinct values.
Categories = Mapping[str, Sequence[str]]

_CODES_SCHEMA = "pos int, col string, code int"
_CODE_ORDER = [("pos", "ascending"), ("code", "ascending")]
_WIDTHS_FILE = "_widths.json"


def fit_categories(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_VALUES
) -> Categories:
    """Collect each column's distinct non-null values as strings in one pass. Numeric columns sort numerically.

    ``max_values`` limits driver memory use. Use ``Vocabulary`` to encode any number of values via a lookup table.
    """
    if not columns:
        return {}
    distinct_values = collect_bounded(
        _distinct_values(df, columns), max_values, "values to give a column each"
    )
    return _collect_categories(distinct_values, columns, get_numeric_columns(df))


def category_index(column: str, values: Sequence[str]) -> Column:
    """Return the zero-based index of the column's value in ``values``, or null if it is null or unseen."""
    position = array_position(
        constant(list(values), "array<string>"), F.expr(f"string({quoted(column)})")
    )
    return (nullif(position, lit(0)) - 1).cast("int")


def one_hot_columns(
    df: DataFrame,
    categories: Categories,
    drop_first: bool = False,
    raise_on_unseen: bool = False,
) -> DataFrame:
    """Replace each categorical column with 0/1 indicator columns named ``<column>_<value>``.

    Null and unseen values encode as all zeros. With ``drop_first``, all zeros represent the first category,
    so set ``raise_on_unseen`` to avoid confusing unseen values with it. Spark column names are case-insensitive,
    so a name that collides with an earlier column gets the first available suffix: ``_2``, ``_3`` and so on.
    """
    passthrough_cols = [name for name in df.columns if name not in categories]
    index_cols, indicators = {}, []
    for i, (name, values) in enumerate(categories.items()):
        index = category_index(name, values)
        if raise_on_unseen:
            index = coalesce(
                index,
                raise_error(concat_ws("", lit(f"unseen {name}: "), as_column(name))),
            )
        index_cols[f"_place_{i}"] = index
        indexed_values = list(enumerate(values))[int(drop_first) :]
        indicators += [
            (f"{name}_{value}", f"int(_place_{i} <=> {position})")
            for position, value in indexed_values
        ]

    used_names = {name.lower() for name in passthrough_cols}
    indicator_exprs = []
    for base_name, expr in indicators:
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        indicator_exprs.append(f"{expr} AS {quoted(name)}")
    return df.withColumns(index_cols).selectExpr(
        *map(quoted, passthrough_cols), *indicator_exprs
    )


@dataclass(frozen=True)
class Vocabulary:
    """The distinct non-null values of a set of columns, at any cardinality. Numeric columns sort numerically.

    Small vocabularies are held in ``listed`` and inlined as literals. Larger ones stay distributed in ``table``
    and are joined. That lookup table holds the column index ``pos``, the value ``col`` and its ``code``.
    """

    columns: Sequence[str]
    widths: Sequence[int]
    listed: Categories | None = None
    table: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from the distinct values of ``columns`` in ``df``."""
        if not columns:
            return cls([], [], {})
        values_df = _distinct_values(df, columns)
        numeric_cols = get_numeric_columns(df)
        head = values_df.limit(MAX_LITERAL_VALUES + 1).toArrow()
        if head.num_rows <= MAX_LITERAL_VALUES:
            categories = _collect_categories(head, columns, numeric_cols)
            return cls(
                list(columns), [len(categories[name]) for name in columns], categories
            )
        numeric_value = when(
            col("pos").isin(
                [i for i, name in enumerate(columns) if name in numeric_cols]
            ),
            col("col"),
        )
        # Sort as double first, then as decimal to break ties between integers that exceed double precision.
        sorted_df = values_df.orderBy(
            "pos",
            numeric_value.cast("double"),
            numeric_value.try_cast("decimal(38)"),
            "col",
        )
        indexed_df = materialize(
            sorted_df.withColumn("order", monotonically_increasing_id())
        )
        table = materialize(
            add_row_number(indexed_df, ["order"], "code", within=["pos"]).to(
                StructType.fromDDL(_CODES_SCHEMA)
            )
        )
        cardinalities = dict(table.groupBy("pos").count().collect())
        return cls(
            list(columns),
            [cardinalities.get(position, 0) for position in range(len(columns))],
            table=table,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        widths = json.loads(files.read_text(spark, f"{path}/{_WIDTHS_FILE}"))
        stored = cls(
            list(widths),
            list(widths.values()),
            table=spark.read.schema(_CODES_SCHEMA).parquet(path),
        )
        return (
            stored
            if sum(stored.widths) > MAX_LITERAL_VALUES
            else cls(stored.columns, stored.widths, stored.fetch())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary to a new Parquet directory."""
        table = self.table
        if table is None:
            rows = (
                (i, value, code)
                for i, values in enumerate(self.listed.values())
                for code, value in enumerate(values)
            )
            table = small_table(spark, rows, _CODES_SCHEMA).coalesce(1)
        table.write.parquet(path)
        files.write_text(
            spark,
            f"{path}/{_WIDTHS_FILE}",
            json.dumps(dict(zip(self.columns, self.widths))),
        )

    def fetch(self, max_values: int = MAX_VALUES) -> Categories:
        """Return each column's values in order. Raises if the lookup table has more than ``max_values`` rows."""
        if self.table is None:
            return self.listed
        values = iter(
            collect_bounded(self.table, max_values, "values to list")
            .sort_by(_CODE_ORDER)["col"]
            .to_pylist()
        )
        return {
            name: list(islice(values, width))
            for name, width in zip(self.columns, self.widths)
        }

    def label_encode(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        """Add ``<column>_code``, the value's index in its column's vocabulary. Null and unseen values map to null."""
        if self.table is None:
            return df.withColumns(
                {
                    name + suffix: category_index(name, values)
                    for name, values in self.listed.items()
                }
            )
        encoded_df = df
        for position, name in enumerate(self.columns):
            lookup_df = self.table.filter(f"pos = {position}").select(
                "col", col("code").alias(name + suffix)
            )
            keyed_df, probe_df = (
                frame.withColumn("_value", as_column(name).cast("string"))
                for frame in (encoded_df, df)
            )
            encoded_df = equi_join(
                keyed_df, lookup_df, {"_value": "col"}, "left", skew_probe=probe_df
            ).drop("_value")
        return encoded_df

    def one_hot_rows(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """One-hot encode in sparse long format: one row per input row and column, naming the active indicator.

        ``width`` is the column's number of indicators. An unseen value has no active indicator, so its ``position``
        and ``indicator`` are null.
        """
        structs_sql = ", ".join(
            f"named_struct('pos', {position}, 'position', {quoted(name + '_code')}, 'value', string({quoted(name)}))"
            for position, name in enumerate(self.columns)
        )
        column_name = get(constant(self.columns, "array<string>"), "pos")
        return (
            self.label_encode(df)
            .selectExpr(*map(quoted, passthrough_cols), f"inline(array({structs_sql}))")
            .select(
                *map(quoted, passthrough_cols),
                column_name.alias("column_name"),
                get(constant(self.widths, "array<int>"), "pos").alias("width"),
                "position",
                when(
                    isnotnull("position"), concat(column_name, lit("_"), "value")
                ).alias("indicator"),
            )
        )


def count_unseen_values(
    df: DataFrame, columns: Sequence[str], split_col: str, train_split: str
) -> DataFrame:
    """For each split and column, count the distinct values and those that do not appear in ``train_split``."""
    counts_df = (
        df.selectExpr(f"{quoted(split_col)} AS part", _unpivot_sql(columns))
        .groupBy("part", "pos", "col")
        .count()
    )
    # After aggregation, each window partition holds one row per split, however frequent the value is.
    is_seen = F.expr("max(is_fitted) OVER (PARTITION BY pos, col)")
    agg_exprs = (
        "count(col) AS n_distinct",
        "count(*) AS n_distinct_with_null",
        "count(col) FILTER (WHERE NOT seen) AS unseen_values",
        "sum(if(seen OR col IS NULL, 0, `count`)) AS unseen_rows",
    )
    return (
        counts_df.withColumn("is_fitted", col("part") == train_split)
        .withColumn("seen", is_seen)
        .groupBy(
            col("part").alias(split_col),
            get(constant(list(columns), "array<string>"), "pos").alias("column_name"),
        )
        .agg(*map(F.expr, agg_exprs))
    )


def _unpivot_sql(columns: Sequence[str]) -> str:
    return (
        f"posexplode(array({', '.join(f'string({quoted(name)})' for name in columns)}))"
    )


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(_unpivot_sql(columns)).filter("col IS NOT NULL").distinct()


def _collect_categories(
    table: pa.Table, columns: Sequence[str], numeric_cols: Sequence[str]
) -> Categories:
    categories: dict[str, list[str]] = {name: [] for name in columns}
    for position, value in sorted(
        zip(table["pos"].to_pylist(), table["col"].to_pylist())
    ):
        categories[columns[position]].append(value)
    return {
        name: sorted(values, key=_size) if name in numeric_cols else values
        for name, values in categories.items()
    }


def _size(number: str) -> tuple[bool, Decimal]:
    """Return a sort key that orders numeric strings by value, with NaN last."""
    return number == "NaN", Decimal(number)
