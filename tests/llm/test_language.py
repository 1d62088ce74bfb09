import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from haulcast.llm import jobs
from haulcast.llm.language import (
    NgramFeatures,
    fit_language_model,
    fit_temperature,
    count_ngrams,
)
from haulcast.llm.linear import NUM_FEATURES, Ftrl, softmax
from haulcast.llm.sampling import BoundedSampler, text_keys
from tests.llm.support import DOCS_SCHEMA, fetch, random_text, with_conflicting_columns
from tests.support import rows

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcde", "bb": "cdefgh", "ру": "абвгд"}
LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(table):
    data = [
        (n, random_text(n, 30, alphabet), lang)
        for n in range(40)
        for lang, alphabet in ALPHABETS.items()
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, random_text(0, 500, "xyz"), None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(data + data[:5] + edge_cases, LABELLED_SCHEMA))
    )


def test_ngrams_are_counted_within_each_text():
    counts = count_ngrams(pa.array(["Ab, 12 ab!", "", "ab"]), 3)
    for row, normalised in enumerate([" ab ab ", " ", " ab "]):
        ngrams = Counter(
            normalised[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalised) - n + 1)
        )
        assert sorted(
            counts.values[counts.bounds[row] : counts.bounds[row + 1]]
        ) == sorted(ngrams.values())


def test_document_frequencies_cover_all_rows(table):
    features = NgramFeatures.fit(
        table([(n, "aaa" if n else "b") for n in range(9)], DOCS_SCHEMA).repartition(3),
        "text",
        1,
    )
    assert sorted(set(features.idf.tolist())) == pytest.approx(
        [1 + np.log(10 / (1 + n)) for n in (9, 8, 1, 0)]
    )


def test_l1_penalty_produces_sparse_weights():
    texts = pa.array(
        [
            random_text(n, 20, alphabet)
            for n in range(60)
            for alphabet in ALPHABETS.values()
        ]
    )
    classes = np.arange(len(texts)) % 3
    features = NgramFeatures(3, np.ones(NUM_FEATURES, np.float32))
    dense_weights, sparse_weights = (
        Ftrl(l1=l1).fit(texts, np.eye(3)[classes], features) for l1 in (0.0, 0.5)
    )
    assert np.count_nonzero(sparse_weights) < np.count_nonzero(dense_weights) / 3
    assert (features(texts).dot(sparse_weights).argmax(axis=1) == classes).all()


def dense(sparse) -> np.ndarray:
    matrix = np.zeros((len(sparse.bounds) - 1, NUM_FEATURES))
    matrix[
        np.repeat(np.arange(len(matrix)), np.diff(sparse.bounds)), sparse.features
    ] = sparse.values
    return matrix


def test_sparse_ftrl_matches_dense_reference():
    texts = pa.array(
        [
            random_text(n, 6, alphabet)
            for n in range(8)
            for alphabet in ALPHABETS.values()
        ]
    )
    targets = np.eye(3)[np.arange(len(texts)) % 3]
    features = NgramFeatures(3, np.ones(NUM_FEATURES, np.float32))
    ftrl = Ftrl(l1=0.1, epochs=6, batch_rows=len(texts))
    x = dense(features(texts))
    weights, grad_sum, proximal_sum, grad_sq_sum = np.zeros((4, 3, NUM_FEATURES))
    for _ in range(ftrl.epochs):
        gradient = (softmax(x @ weights.T) - targets).T @ x
        proximal_sum += (
            (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / ftrl.rate
            * weights
        )
        grad_sum = grad_sum + gradient
        grad_sq_sum = grad_sq_sum + gradient**2
        # Closed-form minimiser of the cumulative linearised loss plus the proximal terms and the L1 and L2 penalties.
        slope = grad_sum - proximal_sum
        curvature = (ftrl.damping + np.sqrt(grad_sq_sum)) / ftrl.rate + ftrl.l2
        weights = np.where(
            np.abs(slope) > ftrl.l1, (np.sign(slope) * ftrl.l1 - slope) / curvature, 0
        )
    assert 0 < np.count_nonzero(weights) < 3 * np.count_nonzero(x.any(axis=0))
    np.testing.assert_allclose(ftrl.fit(texts, targets, features), weights, atol=1e-4)


def test_predictions_match_reference_implementation(table, model):
    def hash_ngram(ngram: str) -> int:
        state = 0
        for char in ngram:
            state = ((state ^ state >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        return state * NUM_FEATURES >> 32

    texts = ["cde", "Dec, 12 ced!", "где cd", random_text(99, 3, "bcdef")]
    expected = []
    for doc_id, text in enumerate(texts):
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        counts = Counter(
            hash_ngram(normalised[i : i + n])
            for n in (1, 2, 3, 4)
            for i in range(len(normalised) - n + 1)
        )
        tfidf = (1 + np.log(list(counts.values()))) * model.features.idf[list(counts)]
        logits = model.weights[:, list(counts)] @ tfidf / np.linalg.norm(tfidf)
        odds = np.exp(logits / model.temperature + model.log_priors)
        expected.append(
            (
                doc_id,
                model.languages[odds.argmax()],
                pytest.approx(odds.max() / odds.sum(), abs=1e-5),
            )
        )
    assert rows(model.predict(table(enumerate(texts), DOCS_SCHEMA))) == expected


def test_ties_resolve_to_first_language(table, model):
    tied_model = replace(
        model, weights=model.weights[[0, 2, 2]], log_priors=np.zeros(3)
    )
    assert rows(
        tied_model.predict(
            table([(1, random_text(1, 20, ALPHABETS["ру"]))], DOCS_SCHEMA)
        )
    ) == [(1, "bb", pytest.approx(0.5, 0.01))]


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = 6 * rng.normal(size=(5000, 4))
    classes = rng.multinomial(1, softmax(logits / 3)).argmax(axis=1)
    assert fit_temperature(logits, classes) == pytest.approx(3, rel=0.1)


def test_sampler_respects_limits_and_keeps_rare_labels(table):
    data = [(n, random_text(n, 10), "common") for n in range(3000)] + [
        (n, "rare text", "rare") for n in range(500)
    ]
    docs = table(
        [*data, (0, "x" * 5000, "rare"), (0, "no label", None)],
        f"{DOCS_SCHEMA}, label string",
    )

    def draw_sample(sampler, df):
        sample = sampler.draw(df, "text", df.select(*text_keys("text"), "label"))
        assert sample.totals == {"common": 3000, "rare": 2}
        return rows(sample.texts["label", "text"])

    row_limited = draw_sample(BoundedSampler(max_texts=40, max_bytes=8000), docs)
    assert Counter(label for label, _ in row_limited) == {"common": 20, "rare": 1}
    byte_limited = draw_sample(
        BoundedSampler(max_texts=40, max_bytes=1000), docs.repartition(5)
    )
    assert (
        set(byte_limited) < set(row_limited)
        and 400 < sum(len(text) for _, text in byte_limited) <= 1000
    )


def test_predict_handles_edge_cases(table, model):
    mixed_language_text = (
        random_text(1, 300, ALPHABETS["aa"])
        + " "
        + random_text(2, 150_000, ALPHABETS["ру"])
    )
    data = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301 🚚"),
        (4, "АБВ ГДА"),
        (5, mixed_language_text),
    ]
    data += [(6, "ghf"), (6, "ghf"), (None, "abba")]
    predictions = rows(
        model.predict(with_conflicting_columns(table(data, DOCS_SCHEMA)))
    )
    assert [lang for _, lang, _ in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "ру",
        "ру",
        "bb",
        "bb",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )
    assert model.predict(table([], DOCS_SCHEMA)).count() == 0


def test_fit_handles_zero_or_one_language(table):
    docs = table([(1, "some words", "en")], LABELLED_SCHEMA)
    assert rows(fit_language_model(docs.limit(0)).predict(docs)) == [(1, "und", 0.0)]
    assert rows(fit_language_model(docs).predict(docs)) == [(1, "en", 1.0)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus, documents):
    predictions = fetch(jobs.identify_languages(spark, corpus))
    assert predictions["held_out"].to_dict() == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.index
    }
    is_correct = (predictions["lang_pred"] == documents["lang"])[
        predictions["held_out"]
    ]
    assert is_correct.mean() >= 0.99
    assert predictions["score"][predictions["held_out"]].mean() == pytest.approx(
        is_correct.mean(), abs=0.02
    )
