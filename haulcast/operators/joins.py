"""Equi-joins that handle skewed join keys by salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulcast.functions.values import quoted
from haulcast.operators import skew
from haulcast.operators.columns import drop_incomplete
from haulcast.runtime import will_be_broadcast

# Column names that both sides share, or a mapping from left names to right names.
JoinKeys = Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping from left column names to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    suffix: str = "_right",
    nulls_match: bool = False,
    skew_probe: DataFrame | None = None,
    unfolded: bool = False,
    rows_per_task: int = skew.ROWS_PER_TASK,
) -> DataFrame:
    """Join on equal keys, salting the left side's hot keys to spread them across tasks.

    The result has the left columns followed by the right non-key columns; conflicting right column
    names get ``suffix``. No broadcast hint is applied: Spark decides based on size.

    ``skew_probe`` is a cheaper DataFrame with roughly the same key frequencies as ``left``.
    In a chain of joins, passing the first table avoids running the earlier joins just to count keys.

    Set ``unfolded`` if ``left`` comes from an explode. Spark uses the pre-explode size estimate
    and would broadcast far too much data, so a sort-merge join is forced.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    key_mapping = normalize_join_keys(on)
    left_keys = list(key_mapping)
    right_keys = [f"_key_{i}" for i in range(len(key_mapping))]
    left_columns = set(left.columns)
    right = right.selectExpr(
        *(
            f"{quoted(name)} AS {key}"
            for name, key in zip(key_mapping.values(), right_keys)
        ),
        *(
            f"{quoted(name)} AS {quoted(name + suffix if name in left_columns else name)}"
            for name in right.columns
            if name not in key_mapping.values()
        ),
    )
    probe_df = left if skew_probe is None else skew_probe
    should_check_skew = skew.needs_skew_check(probe_df, rows_per_task) and (
        unfolded or not will_be_broadcast(right)
    )
    hot_keys = (
        skew.find_hot_keys(probe_df, left_keys, rows_per_task)
        if should_check_skew
        else None
    )
    if hot_keys is not None:
        left = skew.add_salt(left, left_keys, hot_keys)
        right = skew.replicate_across_salts(
            right, right_keys, hot_keys
        ).withColumnRenamed(skew.SALT_COL, "_key_salt")
        left_keys, right_keys = [*left_keys, skew.SALT_COL], [*right_keys, "_key_salt"]
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(name)} {equality_op} {key}"
        for name, key in zip(left_keys, right_keys)
    )
    return left.join(
        right.hint("merge") if unfolded else right, expr(condition), how
    ).drop(skew.SALT_COL, *right_keys)


def complete_case_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Drop rows with missing values from both sides and inner join the rest, so the result has no missing values."""
    return equi_join(
        drop_incomplete(left), drop_incomplete(right), on, skew_probe=skew_probe
    )
