"""Edit-similarity verification for normalised lines, implemented with DataFrame operations.

Edit distance is quadratic in line length. Sketches first filter out lines that only share a phrase, and much
cheaper upper and lower bounds then accept most matches and reject most non-matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from haulcast.llm.frames import bitmap_filtered_join, store, materialize_with_cleanup
from haulcast.llm.line_probes import SHORT_LINE_LENGTH
from haulcast.llm.linking import TILE, filter_members_with_candidates
from haulcast.runtime import get_shuffle_partitions

# Fixed overhead per member, added to its character count. Caps each side of a tile at 256 lines.
_MEMBER_WEIGHT = 4096
_CHUNK_LENGTH = 128
# Shorter words are too frequent to serve as anchors for realigning two lines.
_ANCHOR_BYTES = 5
_ANCHOR_LOOKAHEAD = 24
_AFFIX_LENGTH = 32
# Character n-gram lengths to try when looking for a substring that is missing from the other line.
_MISSING_NGRAM_LENGTHS = (2, 3, 4, 6, 16, 48, 128, 384)
_BITMAP_WORDS = 8
_MAX_LENGTH_SQL = "greatest(a.length, b.length)"
_MAX_WORD_COUNT_SQL = "greatest(a.n_words, b.n_words)"

# Upper bound: the character edits needed to turn word array x into word array y, in one greedy pass that keeps,
# inserts, deletes or substitutes whole words.
_WORD_EDITS_SQL = """aggregate(
    sequence(0, size(x) - 1),
    (0 AS shift, 0 AS cost),
    (s, i) -> CASE
        WHEN x[i] = get(y, i + s.shift) THEN s
        WHEN x[i] = get(y, i + s.shift + 1) THEN (s.shift + 1 AS shift, s.cost + length(y[i + s.shift]) + 1 AS cost)
        WHEN get(x, i + 1) = get(y, i + s.shift) THEN (s.shift - 1 AS shift, s.cost + length(x[i]) + 1 AS cost)
        ELSE (s.shift AS shift, s.cost + greatest(length(x[i]), length(get(y, i + s.shift))) + 1 AS cost)
    END,
    s -> aggregate(slice(y, size(x) + s.shift + 1, size(y)), s.cost, (cost, word) -> cost + length(word) + 1)
)"""
# Upper bound: the sum of edit distances over the segments where word arrays x and y differ. A segment ends at the
# end of the lines, or at an anchor word of x found within the lookahead in y. Two long segments count as replaced.
_SEGMENT_EDITS_SQL = f"""aggregate(
    sequence(0, size(x)),
    (0 AS i, 0 AS j, 0 AS cost),
    (s, n) -> CASE
        WHEN n = s.i AND get(x, n) = get(y, s.j) THEN (n + 1 AS i, s.j + 1 AS j, s.cost AS cost)
        WHEN octet_length(get(x, n)) < {_ANCHOR_BYTES} THEN s
        ELSE transform(
            array(int(if(
                n = size(x),
                size(y) - s.j,
                array_position(slice(y, s.j + 1, n - s.i + {_ANCHOR_LOOKAHEAD}), x[n]) - 1
            ))),
            skipped -> if(skipped < 0, s, (n + 1 AS i, s.j + skipped + 1 AS j, s.cost + zip_with(
                array(concat_ws(' ', slice(x, s.i + 1, n - s.i), '')),
                array(concat_ws(' ', slice(y, s.j + 1, skipped), '')),
                (p, q) -> if(
                    bigint(length(p)) * length(q) > {_CHUNK_LENGTH**2}, greatest(length(p), length(q)), levenshtein(p, q)
                )
            )[0] AS cost))
        )[0]
    END,
    s -> s.cost
)"""
# Upper bound: the sum of edit distances between corresponding chunks of x and y.
_CHUNK_EDITS_SQL = "aggregate(zip_with(x, y, (p, q) -> levenshtein(nvl(p, ''), nvl(q, ''))), 0, (sum, own) -> sum + own)"


@dataclass(frozen=True)
class EditSimilarity:
    """Builds SQL predicates on two lines ``a`` and ``b``, which match at a similarity of ``least`` or higher.

    Their SimHashes are expected to be within Hamming distance ``reach``. Short or equal-length lines are exempt,
    because their edits may affect most words.
    """

    least: Fraction
    reach: int

    def lengths_fit(self) -> str:
        return f"abs(a.length - b.length) <= {self._allowed_edits()}"

    def sketches_are_close(self) -> str:
        return f"bit_count(a.sketch ^ b.sketch) <= {self.reach}"

    def most_words_may_be_shared(self) -> str:
        """Prefilter on the word bitmap ``bits`` and the distinct word count ``n_words``, with no false negatives."""
        numerator, denominator = self.least.as_integer_ratio()
        hamming_distance = " + ".join(
            f"bit_count(a.bits[{n}] ^ b.bits[{n}])" for n in range(_BITMAP_WORDS)
        )
        return f"(a.n_words + b.n_words - ({hamming_distance})) * {denominator}L >= {_MAX_WORD_COUNT_SQL} * {2 * numerator}L"

    def most_words_are_shared(self) -> str:
        """Check that a fraction ``least`` or more of each line's distinct ``words`` occur in the other."""
        numerator, denominator = self.least.as_integer_ratio()
        has_overlap = f"size(array_intersect(a.words, b.words)) * {denominator}L >= {_MAX_WORD_COUNT_SQL} * {numerator}L"
        return f"if({self.most_words_may_be_shared()}, {has_overlap}, false)"

    def promising(self, *prefilters: str) -> str:
        """Check the length filter and all ``prefilters``. The CASE expression enforces their evaluation order."""
        return f"""CASE
            WHEN NOT {self.lengths_fit()} THEN false
            WHEN a.length = b.length OR {_MAX_LENGTH_SQL} < {SHORT_LINE_LENGTH} THEN true
            {" ".join(f"WHEN NOT ({condition}) THEN false" for condition in prefilters)}
            ELSE true
        END"""

    def too_many_runs_are_missing(self) -> str:
        """Check a lower bound that rules out a match for two lines that pass the length filter.

        An n-gram costs at least one edit if the other line lacks it at every offset reachable within the allowed
        edits. Short, disjoint missing n-grams are consumed greedily, and the pair is ruled out if the line contains
        more of them than the number of allowed edits.
        """
        max_edits = self._allowed_edits()
        # Two bytes per character allows indexing without a scan. Spark searches strings faster than binary values.
        ngram = "string(substring(x, at, %d))"
        window = "string(substring(y, greatest(1, at - back), span + %d))"
        byte_sizes = (2 * num_chars for num_chars in _MISSING_NGRAM_LENGTHS)
        branches = " ".join(
            f"WHEN NOT contains({window % size}, {ngram % size}) THEN at + {size}"
            for size in byte_sizes
        )
        next_offset = (
            f"CASE WHEN at > length(x) THEN at {branches} ELSE length(x) + 1 END"
        )
        exceeds_limit = f"aggregate(sequence(0, {max_edits}), 1, (at, edit) -> {next_offset}) <= length(x)"
        shifts = f"array(2 * shiftright({max_edits} + a.length - b.length, 1)), array(2 * {max_edits})"
        is_fixed_width = "length(x) = 2 * a.length AND length(y) = 2 * b.length"
        return _bind_parts_sql(
            f"{is_fixed_width} AND zip_with({shifts}, (back, span) -> {exceeds_limit})[0]",
            "encode(%s, 'UTF-16LE')",
        )

    def holds(self, *prefilters: str) -> str:
        """Check that the pair passes ``promising`` and its two ``line`` values meet the similarity threshold.

        Spark's ``levenshtein`` exits early above its threshold, so long lines are compared starting from the end
        where they differ more.
        """
        max_edits = self._allowed_edits()
        chunks = f"regexp_extract_all(%s, '.{{1,{_CHUNK_LENGTH}}}', 0)"
        prefix_distance, suffix_distance = (
            f"levenshtein({end}(a.line, {_AFFIX_LENGTH}), {end}(b.line, {_AFFIX_LENGTH}))"
            for end in ("left", "right")
        )
        has_common_affix = " OR ".join(
            f"{end}(a.line, {_CHUNK_LENGTH}) = {end}(b.line, {_CHUNK_LENGTH})"
            for end in ("left", "right")
        )
        # This heuristic only affects the order in which the bounds are evaluated.
        likely_mismatch = f"({_MAX_LENGTH_SQL} <= {16 * _CHUNK_LENGTH} AND bit_count(a.sketch ^ b.sketch) > {3 * self.reach // 4})"
        return f"""CASE
            WHEN NOT {self.promising(*prefilters)} THEN false
            WHEN {_MAX_LENGTH_SQL} >= {SHORT_LINE_LENGTH} AND {likely_mismatch} AND {self.too_many_runs_are_missing()} THEN false
            WHEN {_MAX_LENGTH_SQL} >= {SHORT_LINE_LENGTH} AND {_bind_parts_sql(_WORD_EDITS_SQL, "split(%s, ' ')")} <= {max_edits} THEN true
            WHEN {_MAX_LENGTH_SQL} > {2 * _CHUNK_LENGTH} AND {_bind_parts_sql(_SEGMENT_EDITS_SQL, "split(%s, ' ')")} <= {max_edits} THEN true
            WHEN {_MAX_LENGTH_SQL} > {8 * _CHUNK_LENGTH} AND {_bind_parts_sql(_CHUNK_EDITS_SQL, chunks)} <= {max_edits} THEN true
            WHEN {_MAX_LENGTH_SQL} > {2 * _CHUNK_LENGTH} AND NOT {likely_mismatch} AND {self.too_many_runs_are_missing()} THEN false
            WHEN {_MAX_LENGTH_SQL} > {2 * _CHUNK_LENGTH} AND ({has_common_affix}) THEN {_trimmed_levenshtein_sql(max_edits)} >= 0
            WHEN {_MAX_LENGTH_SQL} > {2 * _CHUNK_LENGTH} AND {prefix_distance} < {suffix_distance}
                THEN levenshtein(reverse(a.line), reverse(b.line), {max_edits}) >= 0
            ELSE levenshtein(a.line, b.line, {max_edits}) >= 0
        END"""

    def _allowed_edits(self) -> str:
        numerator, denominator = (1 - self.least).as_integer_ratio()
        return f"int({_MAX_LENGTH_SQL} * {numerator}L DIV {denominator}L)"


@dataclass(frozen=True)
class EditDistanceVerifier:
    """A ``PairVerifier`` for ``(id, line, length, sketch)`` rows.

    A line is verified against its pivot if their sketches are close. Thousands of lines quoting the same passage
    all have close sketches, so two non-pivot members of a candidate group must also share most of their words.
    """

    lines: DataFrame
    similarity: EditSimilarity

    def confirm(self, pairs: DataFrame) -> DataFrame:
        with_left = pairs.join(self.lines.alias("a"), col("left") == col("a.id"))
        with_both = with_left.join(self.lines.alias("b"), col("right") == col("b.id"))
        return with_both.filter(
            self.similarity.holds(self.similarity.sketches_are_close())
        ).select("left", "right")

    def describe(self, members: DataFrame) -> DataFrame:
        """Split candidate groups by line features before joining the text, so it is shuffled only where needed."""
        subgroups = materialize_with_cleanup(
            members.sparkSession, lambda: self._divided(members)
        )
        enriched = _add_word_features(bitmap_filtered_join(self.lines, subgroups, "id"))
        return enriched.withColumn("load", col("length").cast("long") + _MEMBER_WEIGHT)

    def compare(self, unlinked: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare each unlinked member with its tile, main component first, stopping once it matches that component."""
        fields = (
            "component",
            "main",
            "length",
            "sketch",
            "bits",
            "n_words",
            "words",
            "line",
        )
        member = struct((col("component") != col("main")).alias("is_stray"), *fields)
        # These partitions are small but CPU-heavy, so AQE must not coalesce them by size.
        unlinked, candidates = (
            side.repartition(get_shuffle_partitions(side.sparkSession), *TILE)
            for side in (unlinked, candidates)
        )
        tiles = candidates.groupBy(TILE).agg(
            sort_array(collect_list(member)).alias("others")
        )
        is_match = self.similarity.holds(
            self.similarity.sketches_are_close(),
            self.similarity.most_words_are_shared(),
        )
        matched_components = f"""aggregate(others, array(a.component), (found, b) -> CASE
            WHEN array_contains(found, a.main) OR array_contains(found, b.component) THEN found
            WHEN {is_match} THEN array_append(found, b.component)
            ELSE found
        END)"""
        joined = unlinked.select(*TILE, member.alias("a")).join(
            tiles.hint("merge"), TILE
        )
        return joined.selectExpr(
            "a.component AS left", f"explode({matched_components}) AS right"
        ).filter("left != right")

    def _divided(self, members: DataFrame) -> DataFrame:
        """Split each group into short lines, longer lines of equal length, and lines that may share most words."""
        features = _add_word_features(
            bitmap_filtered_join(
                self.lines, store(members.select("id").distinct()), "id"
            )
        ).drop("line", "words")
        bucketed = store(
            members.join(features, "id").selectExpr(
                "*", f"if(length < {SHORT_LINE_LENGTH}, 0, length) AS kind"
            )
        )
        length_buckets = bucketed.groupBy("pivot", "kind").agg(
            expr("min(component) != max(component) AS is_divided")
        )
        same_bucket = bucketed.join(
            store(length_buckets.filter("is_divided")), ["pivot", "kind"], "semi"
        )
        similarity = self.similarity
        conditions = (
            "a.kind != b.kind",
            similarity.sketches_are_close(),
            similarity.lengths_fit(),
        )
        cross_bucket = filter_members_with_candidates(
            bucketed,
            f"if({' AND '.join(conditions)}, {similarity.most_words_may_be_shared()}, false)",
        )
        return cross_bucket.unionByName(
            same_bucket.selectExpr(
                "xxhash64(pivot, kind) AS pivot", "id", "component", "main"
            )
        )


def _add_word_features(lines: DataFrame) -> DataFrame:
    """Add each line's distinct word hashes (``words``), their count (``n_words``) and their bitmap (``bits``)."""
    # Shifts are taken modulo 64, so the lowest six bits of a hash select the bit and the next bits select the long.
    index_mask = 64 * (_BITMAP_WORDS - 1)
    slot_hashes = f"filter(words, word -> word & {index_mask} = n)"
    bits = f"aggregate({slot_hashes}, 0L, (set, word) -> set | shiftleft(1L, word))"
    return (
        lines.withColumn(
            "words",
            expr("array_distinct(transform(split(line, ' '), word -> hash(word)))"),
        )
        .withColumn("n_words", F.size("words"))
        .withColumn(
            "bits", expr(f"transform(sequence(0, {index_mask}, 64), n -> {bits})")
        )
    )


def _trimmed_levenshtein_sql(most: str) -> str:
    """Build SQL for the edit distance of two lines, or -1 if it exceeds ``most``.

    The common prefix and suffix are trimmed first, since they do not affect the distance.
    """

    def common_affix_length_sql(end: str, trimmed_length: str) -> str:
        next_length = "known + shiftleft(1, power)"
        is_common = f"{next_length} <= least(a.length, b.length) - {trimmed_length} AND {end}(a.line, {next_length}) = {end}(b.line, {next_length})"
        return f"array(aggregate(sequence(int(log2(a.length)), 0), 0, (known, power) -> if({is_common}, {next_length}, known)))"

    trimmed_lines = ", ".join(
        f"substring({side}.line, head + 1, {side}.length - head - tail)"
        for side in "ab"
    )
    distance = f"transform({common_affix_length_sql('right', 'head')}, tail -> levenshtein({trimmed_lines}, {most}))[0]"
    return f"transform({common_affix_length_sql('left', '0')}, head -> {distance})[0]"


def _bind_parts_sql(body: str, split_template: str) -> str:
    """Build SQL that evaluates ``body`` with the parts of the two lines bound to ``x`` and ``y``.

    Binding them as lambda arguments ensures that each line is split only once.
    """
    return f"zip_with(array({split_template % 'a.line'}), array({split_template % 'b.line'}), (x, y) -> {body})[0]"
