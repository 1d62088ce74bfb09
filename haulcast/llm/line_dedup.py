"""Corpus-wide exact and fuzzy line deduplication, implemented with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulcast.functions.values import as_column, quoted
from haulcast.llm.edit_similarity import EditSimilarity, EditDistanceVerifier
from haulcast.llm.frames import (
    document_key,
    bitmap_filtered_join,
    store,
    materialize_bucketed,
    materialize_with_cleanup,
)
from haulcast.llm.line_probes import BlockingProbes, explode_words_and_passages
from haulcast.llm.linking import (
    build_candidate_blocks,
    find_linked_components,
    find_shared_buckets,
)
from haulcast.llm.simhash import BlockIndex, simhash, hamming_radius_for_cosine
from haulcast.operators.dedupe import keep_first

# Matching a-z first avoids a Unicode category lookup for most characters.
WORD_PATTERN = r"[a-z[\p{L}\p{M}\p{N}]]+"
# Each byte appears in at most four n-grams, so the SimHash votes of shorter lines fit in 16-bit counters.
_LONG_LINE_BYTES = 2**15 // 4


@dataclass(frozen=True)
class FuzzyLineDedup:
    """Keeps the first occurrence, by id and line number, in each connected component of similar lines.

    Text is split on line feeds. Each line is normalised to its lowercased alphanumeric tokens, joined by single
    spaces, so case, punctuation and whitespace are ignored. Two normalised lines are similar if
    ``1 - edit_distance / max_length`` is at least ``similarity``. Every match is verified against this threshold.

    A line's SimHash is computed from all its distinct words, weighted by length. Pigeonhole blocking finds all
    pairs whose 64-bit SimHashes are within Hamming distance ``radius``. More distant pairs are found by the probes in
    ``line_probes``. At any line length, the probes miss about ``miss_rate`` of the pairs exactly at the threshold that
    differ by word substitutions, insertions or deletions, or by character substitutions, and far fewer of the more
    similar pairs. They often miss pairs with single-character insertions or deletions in most words, which takes
    just one edit in a line of one or two words. See ``EditDistanceVerifier`` for which candidate pairs are verified.

    Edge cases: lines with no letters or digits are always kept, and null text stays null. Long lines are never
    truncated. Rows with the same id and text are treated as one document, and each receives its result. Null ids
    sort first. Empty input produces empty output, and other columns do not affect deduplication.
    """

    similarity: float = 0.8
    radius: int = 3
    miss_rate: float = 0.03
    id_col: str = "doc_id"
    text_col: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, deduplicated text, ``n_lines``, ``n_removed`` and zero-based ``removed_lines``."""
        return self._rewritten(docs).select(
            col("doc.id").alias(self.id_col),
            col("remaining").alias(self.text_col),
            coalesce(array_size("lines"), lit(0)).alias("n_lines"),
            array_size("removed").alias("n_removed"),
            col("removed").alias("removed_lines"),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines, preserving all columns. Documents that lose all their words are dropped."""
        retained_df = self._rewritten(docs).filter(
            (size("removed") == 0) | col("remaining").rlike(WORD_PATTERN)
        )
        cleaned_row = col("row").withField(quoted(self.text_col), col("remaining"))
        return retained_df.select(cleaned_row.alias("row")).select("row.*")

    def _rewritten(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``doc`` key, ``lines``, ``removed`` line numbers and ``remaining`` text."""
        key = document_key(self.id_col, self.text_col)
        text = col("row")[self.text_col]
        texts = docs.select(key, as_column(self.text_col).alias("text"))
        first_occurrences = materialize_with_cleanup(
            docs.sparkSession, lambda: self._firsts(texts)
        )
        line_nos = sequence(lit(0), array_size("lines") - 1)
        non_first = array_except(line_nos, coalesce("firsts", array()))
        removed = coalesce(
            F.filter(
                non_first, lambda line_no: get("lines", line_no).rlike(WORD_PATTERN)
            ),
            array(),
        )
        kept_lines = transform(
            array_except(line_nos, "removed"), lambda line_no: get("lines", line_no)
        )
        return (
            docs.select(key, struct("*").alias("row"))
            .join(first_occurrences, "doc", "left")
            # Use a generator to split the text only once. Spark could inline a plain column into the per-line lambdas.
            .select("*", explode(array(_split_lines(text))).alias("lines"))
            .withColumn("removed", removed)
            .withColumn(
                "remaining",
                when(size("removed") == 0, text).otherwise(
                    array_join(kept_lines, "\n")
                ),
            )
        )

    def _firsts(self, texts: DataFrame) -> DataFrame:
        """For each ``doc``, return ``firsts``: the numbers of its lines that occur first in their components."""
        sketch_radius = hamming_radius_for_cosine(self.similarity, self.miss_rate / 10)
        edit_similarity = EditSimilarity(
            Fraction(self.similarity).limit_denominator(), sketch_radius
        )

        def build_candidates_and_positions() -> DataFrame:
            lines = _extract_distinct_lines(texts)
            return self._suspects(lines, edit_similarity).unionByName(
                lines.select("doc", "line_no"), allowMissingColumns=True
            )

        # Materialize both as one result so that the text of non-candidate lines can be deleted before verification.
        combined_df = materialize_with_cleanup(
            texts.sparkSession, build_candidates_and_positions
        )
        candidates = combined_df.filter("id IS NOT NULL")
        positions = combined_df.filter("id IS NULL")
        # Rank by bucket count: the line in the most shared buckets is the most likely to match the other members.
        members = store(
            candidates.selectExpr(
                "id", "-size(buckets) AS rank", "explode(buckets) AS bucket"
            )
        )
        labels = find_linked_components(
            build_candidate_blocks(members),
            EditDistanceVerifier(
                candidates.select("id", "line", "length", "sketch"), edit_similarity
            ),
        )

        clustered_df = candidates.select(
            "id", struct("doc", "line_no").alias("place")
        ).join(labels, "id")
        canonical_df = store(
            clustered_df.groupBy("component").agg(F.min("place").alias("keep"))
        )
        duplicates = (
            clustered_df.join(canonical_df, "component")
            .filter("place != keep")
            .selectExpr("place.*", "true AS is_repeat")
        )
        firsts_expr = "array_except(collect_list(line_no), collect_list(line_no) FILTER (WHERE is_repeat)) AS firsts"
        return (
            duplicates.union(positions.selectExpr("doc", "line_no", "false"))
            .groupBy("doc")
            .agg(expr(firsts_expr))
        )

    def _suspects(self, lines: DataFrame, edit_similarity: EditSimilarity) -> DataFrame:
        """Return the candidate lines, which share ``buckets`` with other lines, each with its ``sketch``."""
        probes = BlockingProbes(self.similarity, self.miss_rate)
        sketches = store(_compute_sketches(lines, probes))
        fingerprints = sketches.select("id", "sketch")
        index = BlockIndex.for_items(sketches.count(), self.radius)
        bucket_dfs = (
            find_shared_buckets(
                fingerprints, index.entries, index.are_close("a.sketch", "b.sketch")
            ),
            find_shared_buckets(
                sketches,
                probes.file_by_passages,
                expr(edit_similarity.promising(edit_similarity.sketches_are_close())),
            ),
            find_shared_buckets(lines, probes.file_by_letters),
        )
        shared_buckets = (
            reduce(DataFrame.union, bucket_dfs)
            .groupBy("id")
            .agg(collect_list("bucket").alias("buckets"))
        )
        return bitmap_filtered_join(
            lines, store(fingerprints.join(shared_buckets, "id")), "id"
        )


def _compute_sketches(lines: DataFrame, probes: BlockingProbes) -> DataFrame:
    """Return each line's ``length``, ``id``, SimHash ``sketch`` and the ``passages`` used for blocking."""

    def aggregate_sketches(df: DataFrame, counter_bits: int) -> DataFrame:
        features = explode_words_and_passages(df).withColumns(
            {"hash": xxhash64("word"), "weight": octet_length("word")}
        )
        agg_exprs = simhash("hash", "weight", counter_bits).alias(
            "sketch"
        ), probes.passages().alias("passages")
        return features.groupBy("digest", "length", "id").agg(*agg_exprs).drop("digest")

    is_long = octet_length("line") >= _LONG_LINE_BYTES
    return aggregate_sketches(lines.filter(~is_long), 16).union(
        aggregate_sketches(lines.filter(is_long), 32)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _extract_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with an ``id`` and its first occurrence's ``doc`` and ``line_no``."""
    # Matching runs of single-spaced words takes far fewer regex matches than matching each word.
    word_runs = regexp_extract_all(
        lower("raw"), lit(f"{WORD_PATTERN}(?: {WORD_PATTERN})*+"), 0
    )
    occurrences = (
        texts.select(
            "doc", posexplode(_split_lines(col("text"))).alias("line_no", "raw")
        )
        # The generator blocks predicate pushdown, which would make Spark normalise each line twice.
        .select(
            "doc", "line_no", explode(array(array_join(word_runs, " "))).alias("line")
        )
        .filter("line != ''")
        .withColumns({"digest": xxhash64("line"), "length": length("line")})
    )
    first_occurrences = keep_first(
        occurrences, ["digest", "length"], ["doc", "line_no"]
    )
    return materialize_bucketed(
        first_occurrences.withColumn("id", monotonically_increasing_id()),
        ["digest", "length"],
    )
