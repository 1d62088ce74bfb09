"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the table directory. All stages but the last
preserve the input column names and types.

Edge cases: null and empty texts pass the filters and are dropped during mixing, since they have no words. Rows with
the same id and text are collapsed during near-deduplication. Texts are never truncated, ties are broken by the
smaller id, and empty input gives empty output. Columns other than ``doc_id``, ``text``, ``source`` and ``n_chars``
pass through unchanged, even if their names collide with an operator's internal columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from haulcast.llm import jobs
from haulcast.llm.frames import store
from haulcast.llm.line_dedup import FuzzyLineDedup
from haulcast.llm.near_duplicates import NearDuplicateDetector


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return jobs.train_toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose all their words as a result.

    If an int or bigint ``n_chars`` column exists, it is set to the length of the remaining text (null for null text).
    """
    cleaned = FuzzyLineDedup().clean(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    return (
        cleaned.withColumn("n_chars", length("text").cast(n_chars_type))
        if n_chars_type in ("int", "bigint")
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster that shares 80% or more of its five-word shingles."""
    return NearDuplicateDetector(similarity=0.8, shingle_words=5).keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. A document sampled twice yields two rows with the same id."""
    return jobs.build_default_mix(docs).documents(in_order=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including repeats, into training sequences and return a manifest of segment positions."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
