import random
import re
from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest

from haulcast.llm import jobs, jobs_sql
from haulcast.llm.quality_rules import COUNT_COLUMNS, STOP_WORDS, QualityRules, Rule
from tests.llm.support import (
    DOCS_SCHEMA,
    split_on_ascii_whitespace,
    fetch,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, rows


def reference_counts(text: str | None) -> tuple:
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
        "n_stop_words": sum(
            w.lower() in STOP_WORDS and w in (w.lower(), w.capitalize(), w.upper())
            for w in words
        ),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            bool(re.match(r"\s*[-*•]\s", line, re.ASCII)) for line in lines
        ),
        "n_ellipsis_lines": sum(
            split_on_ascii_whitespace(line)[-1].endswith(("...", "…")) for line in lines
        ),
    }
    return tuple(counts[name] for name in COUNT_COLUMNS)


def random_sentences(seed: int, num_words: int) -> str:
    """Generate synthetic text in which every fifth word is a stop word."""
    return " ".join(
        "the" if n % 5 == 0 else word
        for n, word in enumerate(random_text(seed, num_words).split())
    )


def test_counts_match_reference_on_edge_cases(table):
    rng = random.Random(0)
    fragments = [
        *"a a a a b b The tHe É 😀 #$ - • ... … \xa0".split(" "),
        *" " * 14,
        *"\n\n\n\t\r\x0b\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    texts += [
        None,
        "",
        " \n\t",
        "x " * 8,
        "x " * 9,
        "line\nline\r\nline\n \n ",
        "y" * 10**6,
        "again\n" * 50_000,
    ]
    texts += [f"{random_text(1, 150_000)} {random_text(1, 20)}"]
    data = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    report_df = QualityRules().report(
        with_conflicting_columns(table(data, DOCS_SCHEMA))
    )
    assert Counter(rows(report_df.select("doc_id", *COUNT_COLUMNS))) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in data
    )


def test_ngrams_differing_in_one_word_are_not_counted_as_repeats(table):
    ngram = "a b c d e f g h"
    texts = [f"{ngram} {ngram.replace(word, 'other')}" for word in ngram.split()] + [
        f"{ngram} {ngram}"
    ]
    report_df = QualityRules().report(table(enumerate(texts), DOCS_SCHEMA))
    assert [count for _, count in rows(report_df["doc_id", "n_repeat_words"])] == [
        0
    ] * 8 + [16]


def test_filter_supports_streaming_input(spark, table, tmp_path):
    docs_df = table(
        enumerate(
            [
                random_sentences(1, 100),
                random_sentences(2, 5),
                None,
                random_sentences(3, 30) * 3,
            ]
        ),
        DOCS_SCHEMA,
    )
    docs_df.write.parquet(f"{tmp_path}/arrived")
    filtered_df = QualityRules().keep_good(
        spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/arrived")
    )
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert rows(spark.read.parquet(f"{tmp_path}/kept")) == [
        (0, random_sentences(1, 100))
    ]


def test_each_rule_rejects_violating_text(table):
    # Synthetic data: one text per rule that violates only that rule.
    valid_text = random_sentences(1, 100)
    lines = [random_sentences(seed, 10) for seed in range(10)]
    texts = {
        "too_short": random_sentences(1, 19),
        "repeated_passages": f"{valid_text} {random_sentences(1, 20)}",
        "word_length": f"{valid_text} {'x' * 900}",
        "symbols": f"{valid_text} {'#' * 26}",
        "shouting": valid_text.upper(),
        "stuttering": " ".join(f"{word} {word}" for word in valid_text.split()),
        "few_stop_words": random_text(2, 100, "qxzj"),
        "repeated_lines": "\n".join([*lines[:2], *["menu"] * 6]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    docs_df = table(
        [*texts.items(), ("good", valid_text)], "doc_id string, text string"
    )
    report_df = QualityRules().report(docs_df)["doc_id", "failed_rules", "kept"]
    assert rows(report_df) == sorted(
        [("good", [], True), *((name, [name], False) for name in texts)]
    )
    assert rows(QualityRules().losses(docs_df)) == sorted(
        (name, 1, len(text.split()), 1) for name, text in texts.items()
    )


def test_thresholds_are_inclusive(table):
    passage = random_sentences(1, 15)
    texts = [
        random_sentences(0, 20),
        f"{passage} {random_sentences(2, 70)} {passage}",
        f"{passage} {random_sentences(2, 69)} {passage}",
    ]
    report_df = QualityRules().report(table(enumerate(texts), DOCS_SCHEMA))
    assert rows(report_df["doc_id", "kept"]) == [(0, True), (1, True), (2, False)]


def test_rules_load_from_table_and_filter_preserves_schema(table):
    thresholds = [
        ("size", "n_words", None, 2.0, 3.0),
        ("symbols", "n_symbols", "word_chars", None, 0.1),
    ]
    rules = QualityRules.from_table(
        table(
            thresholds, "name string, count string, per string, low double, high double"
        )
    )
    docs_df = with_conflicting_columns(
        table(enumerate([None, "one", "just two", "two #1", "a b c d"]), DOCS_SCHEMA)
    )
    filtered_df = rules.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and rows(
        filtered_df["doc_id", "text"]
    ) == [(2, "just two")]


def test_rule_raises_on_unknown_count_column_or_missing_threshold():
    with pytest.raises(ValueError, match="can only use"):
        Rule("vowels", "n_vowels", high=3)
    with pytest.raises(ValueError, match="no threshold"):
        Rule("size", "n_words")


def test_empty_input_returns_empty_report(table):
    assert QualityRules().report(table([], DOCS_SCHEMA)).count() == 0


def test_job_plan_is_projection_only_and_splits_text_once(spark, corpus):
    plan = get_physical_plan(jobs.quality_verdicts(spark, corpus))
    assert (
        not re.search("Exchange|Generate|Python|Arrow|UDF", plan)
        and plan.count("split(") == 1
    )


def test_job_matches_reference_sql_and_labels(spark, corpus):
    verdicts_df = jobs.quality_verdicts(spark, corpus)
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_rules"), jobs_sql.BASE_QUALITY_COUNTS, corpus
    )
    labelled_pdf = fetch(verdicts_df).join(
        pd.read_parquet(f"{corpus}/labels.parquet").set_index("doc_id")
    )
    assert not (labelled_pdf["kept"] & labelled_pdf["base_failed"]).any()
    keep_rates = (
        labelled_pdf[~labelled_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.99
