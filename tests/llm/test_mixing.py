import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
import xxhash

from haulcast.llm import jobs, jobs_sql
from haulcast.llm.mixing import allocate_capped_budget, mix_sources
from tests.llm.support import DOCS_SCHEMA, fetch, random_text, with_conflicting_columns
from tests.support import assert_matches_sql, rows

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS = {"hot": 1, "small": 6, "middle": 3, None: 2}


@pytest.fixture(scope="module")
def docs(table):
    rng = random.Random(0)
    sources = (
        ["hot"] * 900
        + ["small"] * 30
        + ["middle"] * 300
        + [None] * 200
        + ["unweighted"] * 20
    )
    return table(
        [
            (n, random_text(n, rng.randint(1, 40)), source)
            for n, source in enumerate(sources)
        ],
        SOURCE_DOCS_SCHEMA,
    )


def test_budget_above_caps_is_redistributed_iteratively():
    assert allocate_capped_budget(Fraction(100), [5, 2, 1, 1], [10, 30, 300, 0]) == [
        10,
        30,
        60,
        0,
    ]
    assert allocate_capped_budget(Fraction(100), [1, 0, 1], [10, 50, 20]) == [10, 0, 20]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_budget(Fraction(1), [-1], [1])


def test_schedule_follows_weighted_fair_queuing(docs):
    mix = mix_sources(docs, WEIGHTS)
    report = fetch(mix.report())
    schedule = fetch(
        mix.schedule.selectExpr("doc.id AS doc_id", "epoch", "finish", "position"),
        "position",
    )
    schedule = schedule.join(report, on="doc_id").fillna({"source": "null"})
    assert list(schedule.index) == list(schedule["size"].cumsum() - schedule["size"])
    assert 0 <= report["size"].sum() - schedule["size"].sum() < 40
    assert schedule["finish"].is_monotonic_increasing
    assert np.allclose(
        schedule["finish"],
        schedule.groupby("source")["size"].cumsum() / schedule["target"],
    )
    assert not schedule.duplicated(["doc_id", "epoch"]).any()
    assert schedule.groupby("source")["epoch"].is_monotonic_increasing.all()
    assert schedule.groupby("source")["epoch"].max().to_dict() == {
        "hot": 0,
        "small": 2,
        "middle": 2,
        "null": 2,
    }
    assert report["taken"].equals(
        schedule.groupby("doc_id")["size"].sum().reindex(report.index, fill_value=0)
    )
    first_half = schedule[schedule["finish"] <= 0.5].groupby("source")
    assert (
        (first_half["size"].sum() - first_half["target"].max() / 2)
        .between(-40, 0)
        .all()
    )


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64`` as an unsigned integer."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state


def test_mix_matches_reference_implementation(docs):
    def shuffle_key(doc, epoch: int) -> tuple:
        content_hash = chained_hash(
            *(value.encode() for value in (doc.text, doc.source) if value is not None)
        )
        fields = (5, 4), (epoch, 4), (doc.doc_id, 8), (content_hash, 8)
        return epoch, chained_hash(
            *(value.to_bytes(size, "little") for value, size in fields)
        )

    all_docs, events = docs.collect(), []
    queues = [[doc for doc in all_docs if doc.source == source] for source in WEIGHTS]
    budget, *totals = (
        sum(len(doc.text.split()) for doc in group) for group in (all_docs, *queues)
    )
    for queue, target in zip(
        queues,
        allocate_capped_budget(
            Fraction(budget), WEIGHTS.values(), [3 * n for n in totals]
        ),
    ):
        entries = sorted(
            (shuffle_key(doc, epoch), doc.doc_id, len(doc.text.split()))
            for doc in queue
            for epoch in range(3)
        )
        cumulative_words = accumulate(size for *_, size in entries)
        tiebreaker = queue[0].source is None, queue[0].source
        events += [
            ((words / float(target), tiebreaker), doc_id, size)
            for words, (_, doc_id, size) in zip(cumulative_words, entries)
        ]
    events.sort()
    expected = [
        doc_id
        for (_, doc_id, _), words in zip(
            events, accumulate(size for *_, size in events)
        )
        if words <= budget
    ]
    assert [
        row.doc_id for row in mix_sources(docs, WEIGHTS, seed=5).documents().collect()
    ] == expected


def test_finish_time_ties_are_broken_by_source_name(table):
    tied_df = table(
        [(n, "two words", source) for n, source in enumerate([None, "b", "a"] * 4)],
        SOURCE_DOCS_SCHEMA,
    )
    mixed_df = mix_sources(
        tied_df, lambda sources: dict.fromkeys(sources, 1)
    ).documents()
    assert [row.source for row in mixed_df.collect()] == ["a", "b", None] * 4


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def get_doc_order(df, seed):
        return [
            row.doc_id
            for row in mix_sources(df, WEIGHTS, budget_share=0.3, seed=seed)
            .documents()
            .collect()
        ]

    baseline = get_doc_order(docs, 1)
    assert baseline == get_doc_order(docs.repartition(7), 1) != get_doc_order(docs, 2)
    assert baseline != sorted(baseline)


def test_mix_handles_edge_cases(table):
    long_text = random_text(0, 100_000)
    data = [
        (1, None, "a"),
        (2, " \t", "empty"),
        (3, long_text, "a"),
        (3, long_text, "a"),
        (None, "x\xa0y\x0bz", None),
    ]
    docs = with_conflicting_columns(table(data, SOURCE_DOCS_SCHEMA))
    mix = mix_sources(
        docs, lambda sources: dict.fromkeys(sources, 1), budget_share=5, max_epochs=2
    )
    assert rows(mix.report()) == [
        (None, 2, 2, 4.0, 4, None),
        (1, 0, 100_000, 200_000.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "empty"),
        (3, 100_000, 100_000, 200_000.0, 200_000, "a"),
    ]
    assert mix.documents().dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mix.documents().collect()) == {None: 2, 3: 2}


def test_empty_input_returns_empty_mix(table):
    assert mix_sources(table([], SOURCE_DOCS_SCHEMA), WEIGHTS).report().count() == 0


def test_job_meets_targets_from_reference_sql(spark, corpus):
    report_df = jobs.source_mix(spark, corpus)
    assert_matches_sql(
        report_df["doc_id", "size", "source_size", "target"],
        jobs_sql.SOURCE_TARGETS,
        corpus,
    )
    report = fetch(report_df)
    assert (report["taken"] / report["size"]).isin([0, 1, 2, 3]).all()
    source_stats = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs() <= source_stats["size"]
    ).all()
