"""Mergeable summaries for computing table statistics incrementally, without rescanning any rows.

A summary has one row per column pair. It stores the pair's count, means and centred sums of products, which merge
exactly and without catastrophic cancellation (Chan, Golub and LeVeque, 1979). The row pairing a column with itself also
stores a KLL quantile sketch (Karnin, Lang and Liberty, 2016), whose rank error does not grow with merging.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, spark_partition_id, try_divide, when

from haulcast.functions.values import constant, quoted
from haulcast.runtime import small_table, union_all

SUMMARY_SCHEMA = (
    "x_name string, y_name string, n bigint, n_missing bigint, mean_x double, mean_y double, xx double, yy double, "
    "xy double, min_x double, max_x double, min_y double, max_y double, sketch binary"
)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_PAIR_KEYS = ("x_name", "y_name")
# A sketch of size k has a rank error of at most about 3 / k with 99% confidence. This value leaves a wide margin.
_SKETCH_SIZE_TIMES_ERROR = 8
_MAX_SKETCH_SIZE = 65_535
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_SKETCH_GROUPS = 64


class RunningStatistics:
    """Incremental counts, means, standard deviations, ranges and correlations, plus quartiles within ``rank_error``.

    Null, NaN and infinite values are treated as missing. Pairwise statistics use the rows where both values are present.
    """

    def __init__(self, columns: Sequence[str], rank_error: float = 0.001):
        self.columns = list(columns)
        self._sketch_size = math.ceil(_SKETCH_SIZE_TIMES_ERROR / rank_error)
        if self._sketch_size > _MAX_SKETCH_SIZE:
            raise ValueError(
                f"no sketch is large enough for a rank error of {rank_error}"
            )

    def summarize(
        self, df: DataFrame, previous_summary: DataFrame | None = None
    ) -> DataFrame:
        """Summarize ``df`` and merge the result with ``previous_summary``, if given."""
        column_names = constant(self.columns, "array<string>")
        value_exprs = (f"double({quoted(name)})" for name in self.columns)
        finite_values_sql = ", ".join(
            f"if(abs({value}) < double('inf'), {value}, NULL)" for value in value_exprs
        )
        exploded_df = df.selectExpr(
            f"array({finite_values_sql}) AS numbers"
        ).selectExpr("numbers", "posexplode(numbers) AS (i, x)")
        moments_df = (
            exploded_df.selectExpr("i", "x", "posexplode(numbers) AS (j, y)")
            .filter("i <= j AND x IS NOT NULL AND y IS NOT NULL")
            .groupBy("i", "j")
            .agg(
                *map(
                    expr,
                    (
                        "count(*) AS n",
                        "regr_sxx(y, x) AS xx",
                        "regr_syy(y, x) AS yy",
                        "regr_sxy(y, x) AS xy",
                    ),
                ),
                *(
                    expr(f"{stat}({side}) AS {stat}_{side}")
                    for stat in ("mean", "min", "max")
                    for side in "xy"
                ),
            )
        )
        sketch_exprs = (
            "count_if(x IS NULL) AS n_missing",
            f"kll_sketch_agg_double(x, {self._sketch_size}) AS sketch",
        )
        salted_df = exploded_df.withColumns(
            {"j": col("i"), "part": spark_partition_id() % _SKETCH_GROUPS}
        )
        sketches_df = salted_df.groupBy("i", "j", "part").agg(*map(expr, sketch_exprs))
        partials_df = moments_df.unionByName(sketches_df, allowMissingColumns=True)
        partials_df = partials_df.withColumns(
            {"x_name": get(column_names, "i"), "y_name": get(column_names, "j")}
        ).drop("i", "j", "part")
        return (
            self.merge(partials_df)
            if previous_summary is None
            else self.merge(partials_df, previous_summary)
        )

    def merge(self, *summaries: DataFrame) -> DataFrame:
        """Merge summaries, given in any order, into one summary of all their rows."""
        pair_window = Window.partitionBy(*_PAIR_KEYS)
        weight = try_divide("n", F.sum("n").over(pair_window))
        partials_df = union_all(summaries).withColumn("share", weight)
        means = {f"d{side}": col(f"mean_{side}") for side in "xy"}
        mean_deltas = {
            name: mean - F.sum(col("share") * mean).over(pair_window)
            for name, mean in means.items()
        }
        agg_exprs = (
            *(
                f"coalesce(sum({count_col}), 0) AS {count_col}"
                for count_col in ("n", "n_missing")
            ),
            *(f"sum(share * mean_{side}) AS mean_{side}" for side in "xy"),
            *(
                f"sum({a}{b} + n * d{a} * d{b}) AS {a}{b}"
                for a, b in ("xx", "yy", "xy")
            ),
            *(
                f"{stat}({stat}_{side}) AS {stat}_{side}"
                for side in "xy"
                for stat in ("min", "max")
            ),
            f"kll_merge_agg_double(sketch, {self._sketch_size}) AS sketch",
        )
        return (
            partials_df.withColumns(mean_deltas)
            .groupBy(*_PAIR_KEYS)
            .agg(*map(expr, agg_exprs))
        )

    def report(self, summary: DataFrame) -> DataFrame:
        """Return one row of statistics per ``column_name``, including a ``corr_<name>`` for each column.

        Undefined statistics are null. A correlation is undefined if either column is constant over the pair's rows.
        ``std`` is the sample standard deviation, and every quartile is an actual value of the column.
        """
        pearson_sql = "if(min_x < max_x AND min_y < max_y, try_divide(xy, sqrt(xx) * sqrt(yy)), NULL)"
        symmetric_pairs_sql = "inline(array((x_name AS column_name, y_name AS other), (y_name AS column_name, x_name AS other)))"
        column_stats = {
            "n": "n",
            "n_missing": "n_missing",
            "mean": "if(min_x = max_x, min_x, mean_x)",
            "std": "if(n > 1, if(min_x = max_x, 0, sqrt(xx / (n - 1))), NULL)",
            "min_value": "min_x",
            **{
                name: f"if(n > 0, kll_sketch_get_quantile_double(sketch, {q}D), NULL)"
                for name, q in QUARTILES.items()
            },
            "max_value": "max_x",
        }
        correlation = expr(
            f"if(abs({pearson_sql}) > 1, sign({pearson_sql}), {pearson_sql})"
        )
        agg_exprs = [
            expr(f"max(if(x_name = y_name, {stat_sql}, NULL))").alias(name)
            for name, stat_sql in column_stats.items()
        ]
        agg_exprs += [
            F.max(when(col("other") == name, correlation)).alias(f"corr_{name}")
            for name in self.columns
        ]
        all_columns_df = small_table(
            summary.sparkSession, zip(self.columns), "column_name string"
        )
        pairs_df = summary.selectExpr("*", symmetric_pairs_sql).unionByName(
            all_columns_df, allowMissingColumns=True
        )
        return (
            pairs_df.groupBy("column_name")
            .agg(*agg_exprs)
            .fillna(0, ["n", "n_missing"])
        )
