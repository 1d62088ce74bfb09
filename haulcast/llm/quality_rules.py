"""Heuristic quality rules based on Rae et al. (2021), compiled from a table of thresholds into one expression.

Each text is split into words and lines once, and every rule bounds a count or a ratio of two counts. The result is
a single projection of built-in functions, so it needs no shuffle or Python worker and supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from haulcast.functions.values import as_column
from haulcast.runtime import collect_bounded

MAX_RULES = 1000
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in a is that it for was on with as be by at this have from are or not".split(),
    *"der die das und zu den von mit ist des sich nicht ein eine auf für dem im".split(),
    *"de la le et les des en un une du que est pour qui dans au pas sur avec".split(),
    *"el y los se del las por con no una su para es al lo".split(),
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"
_TRAILING_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)[^\S\n]*+(?:\n|\z)"


@dataclass(frozen=True)
class Rule:
    """Requires ``count``, divided by ``per`` if given, to be between ``low`` and ``high`` inclusive.

    ``count`` and ``per`` must be in ``COUNT_COLUMNS``. Ratios are compared exactly. The rule is skipped when ``per``
    is 0, and for texts with fewer than ``min_words`` words, whose ratios are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} can only use the counts {', '.join(COUNT_COLUMNS)}"
            )
        if self.low is None and self.high is None:
            raise ValueError(f"rule {self.name} has no threshold")

    def fails(self, counts: Column) -> Column:
        """Return a boolean column that is true where the ``counts`` struct violates this rule."""
        count = counts[self.count]
        per = counts[self.per] if self.per else lit(1).cast("long")
        out_of_range = lit(False)
        for threshold, sign in ((self.low, -1), (self.high, 1)):
            if threshold is not None:
                numerator, denominator = (
                    Fraction(threshold).limit_denominator().as_integer_ratio()
                )
                out_of_range |= sign * (count * denominator - per * numerator) > 0
        return (counts["n_words"] >= self.min_words) & (per > 0) & out_of_range


# Rules that apply to every text, regardless of language or content type.
BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=3, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.25),
    Rule("shouting", "n_capitals", per="word_chars", high=0.4),
    Rule("stuttering", "n_stutters", per="n_words", high=0.3),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02, min_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Evaluates texts against ``rules`` defined over these counts:

    - ``n_words``: words separated by ASCII whitespace. ``word_chars`` is their total length in code points.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals`` counts uppercase letters.
    - ``n_stop_words``: words in ``stop_words``, whether lowercase, capitalised or uppercase.
    - ``n_repeat_words``: words in any occurrence, including the first, of a repeated ``window_words``-word n-gram.
    - ``n_stutters``: words equal to the previous word.
    - ``n_lines``: non-blank lines, split on line feeds. Of these, ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis.

    Edge cases: a null text is treated as empty, with all counts 0. Long texts are not truncated. Thresholds are
    inclusive. Duplicate rows and null ids are evaluated normally, empty input gives an empty result, and other
    columns are ignored.
    """

    rules: Sequence[Rule] = PROSE_RULES
    stop_words: Collection[str] = STOP_WORDS
    window_words: int = 8
    id_col: str = "doc_id"
    text_col: str = "text"

    @classmethod
    def from_table(cls, thresholds: DataFrame, **options) -> QualityRules:
        """Load rules, sorted by name, from a DataFrame whose columns match the fields of ``Rule``."""
        rule_cols = [
            field.name for field in fields(Rule) if field.name in thresholds.columns
        ]
        rows = (
            collect_bounded(thresholds.select(*rule_cols), MAX_RULES, "quality rules")
            .sort_by("name")
            .to_pylist()
        )
        return cls(
            [
                Rule(**{key: value for key, value in row.items() if value is not None})
                for row in rows
            ],
            **options,
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the text's ``COUNT_COLUMNS``, its ``failed_rules`` names in rule order, and ``kept``."""

        def apply_rules(counts: Column) -> Column:
            violations = (when(rule.fails(counts), rule.name) for rule in self.rules)
            failed_rules = array_compact(array(*violations).cast("array<string>"))
            count_cols = (counts[name].alias(name) for name in COUNT_COLUMNS)
            return struct(
                *count_cols,
                failed_rules.alias("failed_rules"),
                (size(failed_rules) == 0).alias("kept"),
            )

        return _evaluate_once(
            self._counts(coalesce(as_column(text).cast("string"), lit(""))), apply_rules
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id and the fields of its ``verdict`` struct."""
        results = docs.select(
            as_column(self.id_col).alias("id"),
            self.verdict(self.text_col).alias("verdict"),
        )
        return results.select(col("id").alias(self.id_col), "verdict.*")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all their columns."""
        return docs.filter(self.verdict(self.text_col)["kept"])

    def losses(self, docs: DataFrame) -> DataFrame:
        """Return, for each violated ``rule``, the ``n_docs`` and ``n_words`` it rejects, and ``n_docs_alone``.

        ``n_docs_alone`` counts the documents that fail only this rule, which relaxing it would recover.
        """
        results = docs.select(inline(array(self.verdict(self.text_col))))
        failures = results.selectExpr(
            "n_words",
            "size(failed_rules) = 1 AS alone",
            "explode(failed_rules) AS rule",
        )
        agg_exprs = (
            "count(*) AS n_docs",
            "sum(n_words) AS n_words",
            "count_if(alone) AS n_docs_alone",
        )
        return failures.groupBy("rule").agg(*map(expr, agg_exprs))

    def _counts(self, text: Column) -> Column:
        stop_word_variants = sorted(
            {
                variant
                for word in self.stop_words
                for variant in (word, word.capitalize(), word.upper())
            }
        )

        def compute_counts(tokenized: Column) -> Column:
            words = tokenized["words"]
            lines = tokenized["lines"]
            counts = {
                "n_words": size(words),
                "word_chars": length(array_join(words, "")),
                "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words, self.window_words),
                "n_stutters": size(
                    F.filter(words, lambda word, i: word == get(words, i - 1))
                ),
                "n_stop_words": size(
                    F.filter(words, lambda word: word.isin(stop_word_variants))
                ),
                "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
                "n_lines": size(lines),
                "n_bullet_lines": size(
                    F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
                ),
                "n_ellipsis_lines": regexp_count(text, lit(_TRAILING_ELLIPSIS_PATTERN)),
            }
            return struct(
                *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
            )

        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return _evaluate_once(
            struct(words.alias("words"), lines.alias("lines")), compute_counts
        )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A hash of every second word serves as a prefilter. Only the few n-grams with matching hashes are built as strings
    and compared in full.
    """

    def partial_hash(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(0, ngram_size, 2)))

    def ngram_text(start: Column) -> Column:
        return array_join(F.slice(words, start + 1, ngram_size), " ")

    candidate_starts = _filter_duplicate_starts(
        sequence(lit(0), size(words) - ngram_size), partial_hash
    )
    duplicate_starts = _evaluate_once(
        candidate_starts, lambda starts: _filter_duplicate_starts(starts, ngram_text)
    )
    return when(
        size(words) > ngram_size,
        _evaluate_once(
            duplicate_starts,
            lambda starts: _count_covered_positions(starts, ngram_size),
        ),
    ).otherwise(0)


def _filter_duplicate_starts(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the ``starts`` that have a duplicate key, in ascending order. Skips the sort if all keys are unique."""

    def find_duplicates(keys: Column) -> Column:
        entries = zip_with(
            keys,
            starts,
            lambda key, start: struct(key.alias("key"), start.alias("start")),
        )
        all_unique = size(array_distinct(keys)) == size(keys)
        return when(all_unique, array()).otherwise(
            _evaluate_once(sort_array(entries), _adjacent_duplicate_starts)
        )

    return _evaluate_once(transform(starts, key_fn), find_duplicates)


def _adjacent_duplicate_starts(ordered: Column) -> Column:
    """Given entries sorted by key, return the starts of those whose key equals an adjacent key, in ascending order."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["key"].isin(get(ordered, i - 1)["key"], get(ordered, i + 1)["key"])

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_positions(starts: Column, ngram_size: int) -> Column:
    """Count the distinct positions covered by the n-grams at ``starts``, which must be in ascending order."""
    increments = transform(
        starts, lambda start, i: least(lit(ngram_size), start - get(starts, i - 1))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is re-evaluated per element."""
    return transform(array(value), func)[0]
