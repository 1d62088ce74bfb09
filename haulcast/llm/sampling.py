"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    octet_length,
    xxhash64,
)

from haulcast.llm.frames import store
from haulcast.llm.texts import text_or_empty
from haulcast.runtime import collect_bounded, small_table

MAX_LABELS = 1000

_EXTRA_SAMPLE_KEYS = 100


class Sample(NamedTuple):
    """Sampled ``(text_key, text, label)`` rows, and the number of distinct texts per label in the full table."""

    texts: DataFrame
    totals: dict


def text_keys(text_col: str) -> list[Column]:
    """Return the hash and byte length columns of a text, which are all that is needed to select a sample."""
    text = text_or_empty(text_col)
    return [
        xxhash64(text).alias("text_key"),
        octet_length(text).cast("long").alias("text_bytes"),
    ]


@dataclass(frozen=True)
class BoundedSampler:
    """Samples up to ``max_texts`` untruncated texts and ``max_bytes`` in total, split equally across labels."""

    max_texts: int
    max_bytes: int

    def draw(self, docs: DataFrame, text_col: str, labelled_df: DataFrame) -> Sample:
        """Sample the texts with the lowest hashes. ``labelled_df`` needs the ``text_keys`` columns and a ``label``.

        Duplicates count once and null labels are dropped. Texts larger than half of their label's byte budget
        are skipped. Only the selected texts are shuffled.
        """
        candidates = store(
            labelled_df.where(isnotnull("label"))
            .select("text_key", "text_bytes", "label")
            .distinct()
        )
        label_counts = candidates.groupBy("label").agg(count("*").alias("total"))
        totals = dict(
            zip(
                *collect_bounded(label_counts, MAX_LABELS, "different labels")
                .to_pydict()
                .values()
            )
        )
        texts_per_label, bytes_per_label = (
            limit // max(len(totals), 1) for limit in (self.max_texts, self.max_bytes)
        )

        # Oversample with a hash threshold, leaving each label about twice as many keys as its quota of texts.
        spark = docs.sparkSession
        keys_per_label = 2 * texts_per_label + _EXTRA_SAMPLE_KEYS
        oversampled_df = candidates.join(
            broadcast(small_table(spark, totals.items(), label_counts.schema)), "label"
        ).where(
            ((col("text_key") / 2.0**64 + 0.5) * col("total") <= keys_per_label)
            & (col("text_bytes") <= bytes_per_label // 2)
        )
        oversampled_keys = collect_bounded(
            oversampled_df,
            2 * keys_per_label * len(totals),
            "keys on a sample's shortlist",
        )
        oversampled_keys = oversampled_keys.sort_by("text_key")
        sizes_by_label = oversampled_keys.to_pandas().groupby("label")["text_bytes"]
        within_budget = oversampled_keys.filter(
            (
                (sizes_by_label.cumcount() < texts_per_label)
                & (sizes_by_label.cumsum() <= bytes_per_label)
            ).to_numpy()
        )
        sampled_keys = spark.createDataFrame(
            within_budget, oversampled_df.schema
        ).select("text_key", "label")
        keyed_texts = docs.select(
            text_keys(text_col)[0], text_or_empty(text_col).alias("text")
        )
        return Sample(
            keyed_texts.join(broadcast(sampled_keys), "text_key").distinct(), totals
        )
