"""DataFrame-based blocking keys for similar lines whose SimHashes are too far apart for pigeonhole blocking.

Changing a fifth of a line flips 13 or more bits of its SimHash. At that radius the blocks are so short that nearly all
lines would collide. A probe instead hashes a small part of a line: large enough that unrelated lines rarely collide,
and small enough that edits often leave it intact.

- A passage is a short word n-gram. It is unaffected by edits elsewhere, even if they shift the text.
- A letter probe combines the line length with a few characters at fixed relative positions. It tolerates substitutions
  spread across the line, such as typos or OCR errors, which leave few words intact.
- Short lines have too few passages, so their prefixes and suffixes are also used as probes.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, encode, explode, expr, split

PASSAGE_BYTES = 15
MAX_PASSAGE_WORDS = 5
PROBE_LETTERS = 6
SHORT_LINE_LENGTH = 64

# Lines with a higher mean word length are treated as unspaced text and tokenized into overlapping character 4-grams.
_MAX_MEAN_WORD_LENGTH = 16
_FOUR_GRAM_PATTERN = "(?=(.{4}))"
# (prefix length, suffix length) of each extra probe for a short line.
_PREFIX_SUFFIX_LENGTHS = ((10, 0), (5, 5), (0, 10))


def explode_words_and_passages(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into its distinct ``word`` values, zipped with its ``passage`` hashes.

    A passage starts at every word and spans the fewest words that total at least ``PASSAGE_BYTES``, so short,
    frequent words yield passages with more words. Words are padded with empty strings and passages with nulls.
    """
    is_unspaced = f"octet_length(line) > size(spaced) * {_MAX_MEAN_WORD_LENGTH}L"
    word_exprs = [f"get(words, at + {offset})" for offset in range(MAX_PASSAGE_WORDS)]
    when_clauses = " ".join(
        f"WHEN {' + '.join(f'octet_length({word})' for word in word_exprs[:size])} >= {PASSAGE_BYTES} "
        f"THEN xxhash64({', '.join(word_exprs[:size])})"
        for size in range(2, MAX_PASSAGE_WORDS + 1)
    )
    return (
        lines.withColumn("spaced", split("line", " "))
        .withColumn(
            "words",
            expr(
                f"if({is_unspaced}, regexp_extract_all(line, '{_FOUR_GRAM_PATTERN}'), spaced)"
            ),
        )
        .withColumn("voters", array_distinct("words"))
        .selectExpr("*", "explode(sequence(0, size(words) - 1)) AS at")
        .selectExpr(
            *lines.columns,
            "coalesce(get(voters, at), '') AS word",
            f"CASE {when_clauses} END AS passage",
        )
    )


@dataclass(frozen=True)
class BlockingProbes:
    """Generates enough probes of each kind to miss at most ``miss_rate`` of the pairs at exactly ``similarity``."""

    similarity: float
    miss_rate: float

    def passages(self) -> Column:
        """Return an aggregate that bins a line's passage hashes and takes the minimum of each bin as a probe."""
        intact_prob = self.similarity**4
        bins = self._needed(intact_prob / (2 - intact_prob))
        return array(
            *(
                expr(f"min(passage) FILTER (WHERE pmod(passage, {bins}) = {i})")
                for i in range(bins)
            )
        )

    def file_by_passages(self, sketches: DataFrame) -> DataFrame:
        """Explode ``passages`` into one row per non-null ``bucket``."""
        return (
            sketches.withColumn("bucket", explode("passages"))
            .drop("passages")
            .filter("bucket IS NOT NULL")
        )

    def file_by_letters(self, lines: DataFrame) -> DataFrame:
        """Return ``(id, bucket)`` entries for the letter probes and prefix/suffix probes of each ``line``."""
        rng = random.Random(0)
        count = self._needed(self.similarity**PROBE_LETTERS)
        positions = (
            ", ".join(f"{rng.random()}D" for _ in range(PROBE_LETTERS))
            for _ in range(count)
        )
        probes = f"array({', '.join(f'array({fractions})' for fractions in positions)})"
        # UTF-16 code units are a fixed two bytes, so a probe can index its positions directly.
        char_exprs = (
            f"substring(units, 2 * int({probes}[probe][{n}] * shiftright(length(units), 1)) + 1, 2)"
            for n in range(PROBE_LETTERS)
        )
        affix_cases = (
            f"WHEN {probe_idx} THEN xxhash64(probe, left(line, {prefix_len}), right(line, {suffix_len}))"
            for probe_idx, (prefix_len, suffix_len) in enumerate(
                _PREFIX_SUFFIX_LENGTHS, count
            )
        )
        bucket = f"CASE probe {' '.join(affix_cases)} ELSE xxhash64(probe, length, {', '.join(char_exprs)}) END AS bucket"
        last_probe = f"if(length < {SHORT_LINE_LENGTH}, {count + len(_PREFIX_SUFFIX_LENGTHS) - 1}, {count - 1})"
        encoded = lines.withColumn("units", encode("line", "UTF-16BE"))
        return encoded.selectExpr(
            "*", f"explode(sequence(0, {last_probe})) AS probe"
        ).selectExpr("id", bucket)

    def _needed(self, match_prob: float) -> int:
        """Return the number of probes needed to meet ``miss_rate`` if each matches with probability ``match_prob``."""
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
        )
