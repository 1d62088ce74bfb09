"""Jobs that run the corpus operators on full tables. Each job takes a Spark session and a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract,
    when,
)

from haulcast.llm.graph_search import GraphSearch
from haulcast.llm.inner_product import InnerProductSearch, quantize
from haulcast.llm.language import fit_language_model
from haulcast.llm.line_dedup import FuzzyLineDedup
from haulcast.llm.mixing import MixResult, mix_sources
from haulcast.llm.near_duplicates import NearDuplicateDetector
from haulcast.llm.packing import pack_chunks
from haulcast.llm.quality import fit_quality_model
from haulcast.llm.quality_rules import BASE_RULES, QualityRules
from haulcast.llm.tokens import tokenize_and_chunk
from haulcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from haulcast.llm.urls import (
    ALLOW,
    BLOCK,
    RuleMiner,
    classify_urls,
    match_listed_rule,
    extract_path,
)
from haulcast.sources.tables import table_path

LISTED_URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 25% holdout, flagged ``held_out``, is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(4) == 2
    predictions = fit_language_model(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity of 5-word shingles, and flag each cluster's first."""
    return NearDuplicateDetector(similarity=0.85).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    graph_search = GraphSearch()
    return graph_search.search(
        graph_search.build(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the same size as the corpus."""
    return build_default_mix(read_corpus_table(spark, data_dir, "documents")).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of a 20% holdout, flagged ``held_out``, are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted,
        "toxic_words",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from labelled URLs.

    A URL's label comes from its matching listed rule or, if there is none, from the document whose id ends its
    path. URLs of toxic or low-quality documents are labelled as blocked.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url = col("url")
    doc_id = regexp_extract(extract_path(url), r"/(\d+)\D*$", 1).try_cast("long")
    urls = pages.select(
        "url",
        match_listed_rule(url, LISTED_URL_RULES)["verdict"].alias("listed"),
        doc_id.alias("doc_id"),
    )
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    content_verdict = (
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("by_content")
    )
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", content_verdict
    )
    labelled = urls.join(labels, "doc_id", "left").select(
        "url", coalesce("listed", "by_content").alias("verdict")
    )
    return classify_urls(pages, LISTED_URL_RULES, RuleMiner().mine(labelled))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the top 5 matches for each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return InnerProductSearch().search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    return FuzzyLineDedup().report(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on heuristics instead of labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs).score(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules to each document. ``base_failed`` flags those that are too short or repetitive."""
    report = QualityRules().report(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return report.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents whose labels are not in the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def build_default_mix(docs: DataFrame) -> MixResult:
    """Mix the sources, cycling through weights 5, 2, 1 in sorted order, with at most three epochs per document."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        budget_share=1.0,
        max_epochs=3,
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position and token id checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed_chunks, SEQUENCE_TOKENS)


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id. Null ids get -1, meaning no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))
