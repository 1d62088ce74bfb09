"""Spark ML stage that encodes input columns into a single feature vector."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    from_json,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from haulcast.functions.values import as_column, constant, quoted
from haulcast.ml.encoding import Vocabulary
from haulcast.ml.scaling import Scales, fit_scales
from haulcast.ml.signature import conform_to_signature, infer_input_signature
from haulcast.runtime import run_concurrently

FEATURES_COL = "features"

_CODE_COL = "__code"


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the input schema, scaling statistics for continuous columns and the vocabulary of text columns."""

    continuous = Param(Params._dummy(), "continuous", "inputs to standardise")
    plain = Param(Params._dummy(), "plain", "numeric inputs to pass on unchanged")
    text = Param(Params._dummy(), "text", "inputs to one-hot encode")
    drop_first = Param(
        Params._dummy(),
        "drop_first",
        "whether each text input's first value gets no indicator",
    )

    def __init__(
        self,
        continuous: Sequence[str] = (),
        plain: Sequence[str] = (),
        text: Sequence[str] = (),
        drop_first: bool = False,
    ):
        super().__init__()
        self._set(
            continuous=list(continuous),
            plain=list(plain),
            text=list(text),
            drop_first=drop_first,
        )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        continuous, plain, text = map(
            self.getOrDefault, (self.continuous, self.plain, self.text)
        )
        signature = infer_input_signature(dataset, [*continuous, *plain, *text])
        scales, vocabulary = run_concurrently(
            dataset.sparkSession,
            lambda: fit_scales(dataset, continuous),
            lambda: Vocabulary.fit(dataset, text),
        )
        return self._copyValues(FeatureEncoderModel(vocabulary))._set(
            signature=signature, scales=scales
        )


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Adds ``features``: standardised columns, then ``plain`` passthrough columns, then one-hot indicators.

    Missing or mistyped input columns are rejected, and null numeric values become NaN. A null or unseen text value
    sets no indicator. With ``drop_first`` it would be indistinguishable from the first category, so it raises an
    error naming the column instead. Use ``flag_unseen`` to find such rows beforehand.

    The full vocabulary, including dropped first categories, is saved as a Parquet table alongside the parameters.
    """

    signature = Param(Params._dummy(), "signature", "the type of each input")
    scales = Param(
        Params._dummy(), "scales", "the mean and deviation of each continuous input"
    )
    plain = Param(Params._dummy(), "plain", "numeric inputs to pass on unchanged")
    drop_first = Param(
        Params._dummy(),
        "drop_first",
        "whether each text input's first value gets no indicator",
    )

    def __init__(self, vocabulary: Vocabulary | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EncoderReader(cls)

    def write(self) -> DefaultParamsWriter:
        return _EncoderWriter(self)

    @property
    def input_types(self) -> dict[str, str]:
        """The name and type of every input column."""
        return self.getOrDefault(self.signature)

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order, ``<column>_<value>`` for indicators. Only this collects the full vocabulary."""
        categories = self.vocabulary.fetch().items()
        return [
            *self._scales,
            *(
                f"{name}_{value}"
                for name, values in categories
                for value in values[self._skipped :]
            ),
        ]

    def flag_unseen(self, df: DataFrame) -> DataFrame:
        """Add ``unseen``, an array with the ``column_name`` and ``value`` of each null or unseen text input in the row."""
        encoded_df = self.vocabulary.label_encode(
            conform_to_signature(df, self.input_types), _CODE_COL
        )
        return encoded_df.select(
            *map(quoted, df.columns), self._unseen().alias("unseen")
        )

    @property
    def _scales(self) -> Scales:
        return {
            **self.getOrDefault(self.scales),
            **dict.fromkeys(self.getOrDefault(self.plain), (0.0, 1.0)),
        }

    @property
    def _skipped(self) -> int:
        return int(self.getOrDefault(self.drop_first))

    @property
    def _starts(self) -> list[int]:
        """The start offset of each text column's indicators, followed by the total vector size."""
        widths = (max(width - self._skipped, 0) for width in self.vocabulary.widths)
        return list(accumulate(widths, initial=len(self._scales)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = conform_to_signature(dataset, self.input_types)
        if self._skipped or self.vocabulary.listed is None:
            df = self.vocabulary.label_encode(df, _CODE_COL)
        df = (
            self._assemble_by_code(df)
            if self.vocabulary.listed is None
            else self._assemble_by_value(df)
        )
        vector = col("_vector")
        if self._skipped:
            unseen = self._unseen()
            messages = transform(
                unseen, lambda x: format_string("unseen %s: %s", x.column_name, x.value)
            )
            vector = when(F.size(unseen) == 0, vector).otherwise(
                raise_error(array_join(messages, "; "))
            )
        features = _with_vector_size(vector, FEATURES_COL, self._starts[-1])
        return df.select("*", features).selectExpr(
            *map(quoted, dataset.columns), FEATURES_COL
        )

    def _numbers(self) -> Column:
        # Numeric and text columns are each processed as one array. With one expression per column, the
        # generated method grows too large for the JVM to compile and runs three times slower.
        values = expr(
            f"CAST(array({', '.join(f'double({quoted(name)})' for name in self._scales)}) AS array<double>)"
        )
        scales = constant(list(self._scales.values()), "array<array<double>>")
        return zip_with(
            values,
            scales,
            lambda x, scale: coalesce((x - scale[0]) / scale[1], lit(math.nan)),
        )

    def _assemble_by_value(self, df: DataFrame) -> DataFrame:
        """Add ``_vector`` from an in-memory vocabulary, without a join."""
        numeric_vector = array_to_vector(self._numbers())
        categories = self.vocabulary.listed
        # Prefix each value with its column index so that a single vocabulary covers all text columns.
        tokens = [
            f"{i}:{value}"
            for i, values in enumerate(categories.values())
            for value in values[self._skipped :]
        ]
        if not tokens:
            return df.withColumn("_vector", numeric_vector)
        tokens_sql = ", ".join(
            f"concat('{i}:', string({quoted(name)}))"
            for i, name in enumerate(categories)
        )
        df = df.select(
            "*",
            _with_vector_size(numeric_vector, "_numbers", len(self._scales)),
            expr(f"array({tokens_sql}) AS _tagged"),
        )
        df = CountVectorizerModel.from_vocabulary(
            tokens, "_tagged", "_indicators"
        ).transform(df)
        input_cols = ["_numbers", "_indicators"] if self._scales else ["_indicators"]
        return VectorAssembler(
            inputCols=input_cols, outputCol="_vector", handleInvalid="keep"
        ).transform(df)

    def _assemble_by_code(self, encoded_df: DataFrame) -> DataFrame:
        """Add a sparse ``_vector``. Built-in Spark ML stages would list every feature in the schema metadata."""
        codes = (
            as_column(name + _CODE_COL) - self._skipped
            for name in self.vocabulary.columns
        )
        indices = array_compact(
            array(
                *(
                    when(code >= 0, offset + code)
                    for code, offset in zip(codes, self._starts)
                )
            )
        )
        vector_struct = struct(
            lit(0).alias("type"),
            lit(self._starts[-1]).alias("size"),
            concat(
                constant(list(range(len(self._scales))), "array<int>"), indices
            ).alias("indices"),
            concat(self._numbers(), array_repeat(lit(1.0), F.size(indices))).alias(
                "values"
            ),
        )
        # No function or cast builds a sparse vector from a struct, but a JSON round trip does, without losing precision.
        parsed = from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))
        return encoded_df.withColumn("_vector", parsed[0])

    def _unseen(self) -> Column:
        values = {
            name: as_column(name).cast("string").alias("value")
            for name in self.vocabulary.columns
        }
        structs = (
            when(isnull(as_column(name + _CODE_COL)), struct(lit(name), value))
            for name, value in values.items()
        )
        return array_compact(
            array(*structs).cast("array<struct<column_name: string, value: string>>")
        )


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.save(self.sparkSession, f"{path}/vocabulary")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        model.vocabulary = Vocabulary.load(self.sparkSession, f"{path}/vocabulary")
        return model


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column and attach its size as metadata, so Spark ML need not read a row to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
