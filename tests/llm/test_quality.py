import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from haulcast.llm import jobs, quality
from haulcast.llm.linear import NUM_FEATURES
from haulcast.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    PROSE_LABELING_FUNCTIONS,
    LabelModel,
    cast_votes,
    fit_quality_model,
)
from tests.llm.support import DOCS_SCHEMA, fetch, with_conflicting_columns
from tests.support import rows

# Synthetic data: a clean passage and four deliberately corrupted versions of it.
PASSAGE = (
    "The ferry left the harbour at dawn, and most of the passengers went below to sleep. A few of us stayed "
    "on deck to watch the coast sink into the haze. By noon there was nothing around us but water."
)
CORRUPTED_PASSAGES = [
    " ".join(f"{word}###" for word in PASSAGE.split()),
    " ".join(f"{word}!!" for word in PASSAGE.upper().split()),
    " | ".join(word for word in PASSAGE.split() if len(word) > 3),
    " ".join(["harbour"] * 40),
]


def test_multiple_labeling_functions_flag_each_corrupted_passage():
    clean_votes, empty_votes, *corrupted_votes = cast_votes(
        PROSE_LABELING_FUNCTIONS, pa.array([PASSAGE, "", *CORRUPTED_PASSAGES])
    )
    assert BAD not in clean_votes and (clean_votes == GOOD).sum() > 5
    assert (empty_votes == ABSTAIN).all()
    assert all((votes == BAD).sum() >= 3 for votes in corrupted_votes)


def test_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55, 0.55])
    true_labels = (rng.random(40_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 6)) < accuracies,
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.priors[GOOD] == pytest.approx(0.7, abs=0.02)
    majority_labels = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (model.posterior(votes).argmax(axis=1) == true_labels).mean() > (
        majority_labels == true_labels
    ).mean() + 0.04


def test_em_on_aggregated_vote_patterns_matches_per_document_em():
    rng = np.random.default_rng(1)
    true_labels = rng.integers(2, size=(150, 1))
    votes = np.where(
        rng.random((150, 4)) < [0.9, 0.8, 0.8, 0.6],
        true_labels,
        rng.integers(3, size=(150, 4)),
    ).tolist()
    pseudocounts = {BAD: (2.0, 1.0, 1.0), GOOD: (0.1, 2.9, 1.0)}
    posteriors = [
        {GOOD: 0.5 ** doc_votes.count(BAD), BAD: 1 - 0.5 ** doc_votes.count(BAD)}
        for doc_votes in votes
    ]
    for _ in range(200):
        class_counts, vote_counts = Counter(), Counter()
        for doc_votes, posterior in zip(votes, posteriors):
            class_counts.update(posterior)
            vote_counts.update(
                {
                    (label, *indexed_vote): posterior[label]
                    for label in posterior
                    for indexed_vote in enumerate(doc_votes)
                }
            )
        for doc_votes, posterior in zip(votes, posteriors):
            for label, class_count in class_counts.items():
                likelihoods = (
                    (vote_counts[label, n, vote] + pseudocounts[label][vote])
                    / (class_count + 4)
                    for n, vote in enumerate(doc_votes)
                )
                posterior[label] = (class_count + 1) * math.prod(likelihoods)
            posterior.update(
                {
                    label: weight / sum(posterior.values())
                    for label, weight in posterior.items()
                }
            )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(votes))[:, GOOD] == pytest.approx(
        [posterior[GOOD] for posterior in posteriors], abs=2e-3
    )


def test_batch_scores_match_per_text_linear_reference(table):
    weights = np.random.default_rng(2).normal(size=(2, NUM_FEATURES))
    texts = [PASSAGE, "a", "a a", *CORRUPTED_PASSAGES]
    expected = []
    for doc_id, text in enumerate(texts):
        _, features, values = quality.hashed_features(pa.array([text]))
        margin = sum(
            value * (weights[GOOD, feature] - weights[BAD, feature])
            for feature, value in zip(features, values)
        )
        assert math.hypot(*values) == pytest.approx(1)
        expected.append(
            (doc_id, pytest.approx(1 / (1 + math.exp(-margin))), margin >= 0)
        )
    assert (
        rows(
            quality.QualityModel((), None, weights).score(
                table(enumerate(texts), DOCS_SCHEMA).coalesce(1)
            )
        )
        == expected
    )


def test_scores_edge_cases_and_unseen_texts(table, documents):
    edge_case_rows = [(None, None), (1, ""), (2, " \n"), (3, "🚚"), (3, "🚚")]
    model = fit_quality_model(
        with_conflicting_columns(
            table([*documents["text"].items(), *edge_case_rows], DOCS_SCHEMA)
        )
    )
    texts = [
        None,
        "",
        PASSAGE,
        f"{PASSAGE} " * 5000,
        f"{PASSAGE} " * 5 + f"{CORRUPTED_PASSAGES[0]} " * 5000,
        *CORRUPTED_PASSAGES,
    ]
    actual = rows(
        model.score(
            with_conflicting_columns(
                table([*enumerate(texts), (2, PASSAGE), (None, PASSAGE)], DOCS_SCHEMA)
            )
        )
    )
    assert [doc_id for doc_id, _, keep in actual if keep] == [None, 2, 2, 3]
    assert [score for doc_id, score, _ in actual if doc_id in (0, 1)] == [0, 0]
    assert model.score(table([], DOCS_SCHEMA)).count() == 0


def test_model_fit_on_empty_input_returns_neutral_score(table):
    assert rows(
        fit_quality_model(table([], DOCS_SCHEMA)).score(
            table([(1, PASSAGE)], DOCS_SCHEMA)
        )
    ) == [(1, 0.5, True)]


def test_job_scores_agree_with_held_out_labels(spark, corpus, documents):
    scores_pdf = fetch(jobs.quality_scores(spark, corpus))
    assert scores_pdf.index.equals(documents.index)
    keep_rates = (
        pd.read_parquet(f"{corpus}/labels.parquet")
        .join(scores_pdf, on="doc_id")
        .groupby("quality")["keep"]
        .mean()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05
