"""Minority class oversampling by interpolating between neighbouring rows (SMOTE; Chawla et al., JAIR 2002)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulcast.ml.classifiers import TrainingSet
from haulcast.ml.neighbours import BLOCK_ROWS, nearest_neighbours
from haulcast.operators.numbering import add_row_number
from haulcast.runtime import checkpoint, small_table

DEFAULT_NEIGHBOURS = 5
# For classes larger than one block, approximate kNN is much cheaper than exact kNN and gives equally good models.
DEFAULT_SLACK = 1.02

_SYNTHETIC_SCHEMA = "synthetic_id bigint, label int, base_id bigint, neighbour_id bigint, fraction double, features array<double>"


def find_minority_neighbours(
    train: TrainingSet, k: int = DEFAULT_NEIGHBOURS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours within the minority class as ``(id, neighbour_rank, neighbour_id, distance)``.

    If the classes are the same size, label 1 is the minority. Ranks start at 1 and are ordered by distance, then ID.
    The result is empty if the class has fewer than two rows.
    """
    minority_label, minority_size, _ = _get_class_imbalance(train)
    minority_df = train.rows.filter(col("label") == minority_label)
    points_df = checkpoint(
        minority_df.select(
            col("id").alias("point"), vector_to_array(col("features")).alias("vector")
        )
    )
    neighbours_df = nearest_neighbours(
        points_df, minority_size, k, block_rows=block_rows
    )
    exploded_df = neighbours_df.selectExpr(
        "point AS id", "distances", "posexplode(neighbours) AS (place, neighbour_id)"
    )
    return exploded_df.selectExpr(
        "id",
        "place + 1 AS neighbour_rank",
        "neighbour_id",
        "distances[place] AS distance",
    )


def generate_smote_samples(
    train: TrainingSet,
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = 0,
    slack: float | None = DEFAULT_SLACK,
) -> DataFrame:
    """Generate enough minority samples to balance the classes, or none if the minority has fewer than two rows.

    Each sample is interpolated at a random ``fraction`` between a base row and one of its ``k`` nearest
    minority neighbours, which are exact if ``slack`` is None. Base rows are spread evenly over the
    class. Random values are derived by hashing the seed and the sample ID, so the output is
    deterministic across reruns and task retries.
    """
    minority_label, minority_size, num_synthetic = _get_class_imbalance(train)
    spark = train.rows.sparkSession
    if not num_synthetic:
        return small_table(spark, [], _SYNTHETIC_SCHEMA)

    minority_df = add_row_number(
        train.rows.filter(col("label") == minority_label), ["id"], "point"
    )
    points_df = checkpoint(
        minority_df.select(
            "id", "point", vector_to_array(col("features")).alias("vector")
        )
    )
    base_df = points_df.join(
        nearest_neighbours(points_df, minority_size, k, seed, slack), "point"
    )

    def uniform_sql(salt: int) -> str:
        return (
            f"(shiftrightunsigned(xxhash64({int(seed)}L, {salt}, id), 11) / {2**53}D)"
        )

    draws_df = spark.range(num_synthetic).selectExpr(
        "id AS synthetic_id",
        f"least(floor((id + {uniform_sql(0)}) * {minority_size / num_synthetic!r}D), {minority_size - 1}) AS point",
        f"{uniform_sql(1)} AS pick",
        f"{uniform_sql(2)} AS fraction",
    )
    return (
        draws_df.join(base_df, "point")
        .selectExpr(
            "synthetic_id",
            "fraction",
            "id AS base_id",
            "vector AS base",
            "neighbours[int(pick * size(neighbours))] AS point",
        )
        .join(points_df, "point")
        .selectExpr(
            "synthetic_id",
            f"{int(minority_label)} AS label",
            "base_id",
            "id AS neighbour_id",
            "fraction",
            "zip_with(base, vector, (a, b) -> a + fraction * (b - a)) AS features",
        )
    )


def oversample(train: TrainingSet, seed: int = 0) -> TrainingSet:
    """Return the training set with SMOTE samples appended. Their IDs count up from the minimum 64-bit integer."""
    minority_label, minority_size, num_synthetic = _get_class_imbalance(train)
    if not num_synthetic:
        return train
    synthetic_df = generate_smote_samples(train, seed=seed).select(
        (col("synthetic_id") + -(2**63)).alias("id"),
        "label",
        array_to_vector(col("features")).alias("features"),
    )
    balanced_df = train.rows.select("id", "label", "features").union(synthetic_df)
    return TrainingSet(
        balanced_df,
        {**train.class_sizes, minority_label: minority_size + num_synthetic},
    )


def _get_class_imbalance(train: TrainingSet) -> tuple[int, int, int]:
    """Return the minority label, its row count, and the number of samples to generate (0 with fewer than two rows)."""
    minority_label = min((1, 0), key=lambda label: train.class_sizes.get(label, 0))
    minority_size = train.class_sizes.get(minority_label, 0)
    return (
        minority_label,
        minority_size,
        len(train) - 2 * minority_size if minority_size >= 2 else 0,
    )
