"""Language identification: sparse softmax regression on TF-IDF character n-grams, with temperature scaling."""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import as_column
from haulcast.llm.linear import NUM_FEATURES, Ftrl, SparseRows, softmax
from haulcast.llm.sampling import BoundedSampler, text_keys
from haulcast.llm.texts import (
    lengths_to_offsets,
    chunks,
    to_code_points,
    map_characters,
    map_texts,
    text_or_empty,
)

UNDETERMINED = "und"
# Augment each training text with excerpts of these word counts so that the model learns to classify short texts.
EXCERPT_WORDS = (1, 1, 2, 4, 12)
CALIBRATION_STRIDE = 5

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed character n-grams of length 1 to ``longest``, weighted by ``(1 + log count) * idf``."""

    longest: int
    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str, max_n: int) -> NgramFeatures:
        """Fit IDF weights on all documents. Each task emits one partial document frequency per feature."""

        def count_doc_freqs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra slot after the last feature holds the total document count.
            counts = np.zeros(NUM_FEATURES + 1, np.int64)
            for batch in batches:
                counts[NUM_FEATURES] += batch.num_rows
                for rows in chunks(batch[0]):
                    counts += np.bincount(
                        count_ngrams(batch[0][rows], max_n).features,
                        minlength=len(counts),
                    )
            yield pa.record_batch(
                {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
            )

        partial_counts = docs.select(text_or_empty(text_col)).mapInArrow(
            count_doc_freqs, "feature long, documents long"
        )
        total_counts = (
            partial_counts.groupBy("feature")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
        )
        doc_freqs = np.zeros(NUM_FEATURES + 1)
        doc_freqs[total_counts["feature"].to_numpy()] = total_counts[
            "documents"
        ].to_numpy()
        return cls(
            max_n,
            (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32),
        )

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = count_ngrams(texts, self.longest)
        return counts.unit_rows((1 + np.log(counts.values)) * self.idf[counts.features])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with one ``weights`` row and one ``log_priors`` entry per language."""

    languages: tuple[str, ...]
    features: NgramFeatures
    weights: np.ndarray
    temperature: float
    log_priors: np.ndarray

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, most likely language (``lang_pred``) and that language's probability (``score``).

        Runs in a single pass with no shuffle. Predictions depend only on the text, which is never truncated.

        Edge cases: null texts and texts with no letters get ``und`` with a score of 0, as does every text if the
        model was trained without labels. Ties are broken by language sort order. Duplicate rows and null ids
        are scored like any other row, and empty input produces empty output.
        """
        return map_texts(
            docs, text_col, [id_col], self._predict, "lang_pred string, score double"
        )

    def _predict(self, texts: pa.Array) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = softmax(
            self.features(texts).dot(self.weights) / self.temperature + self.log_priors
        )
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        predicted_idx = np.where(has_letters, probs.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_idx),
            probs.max(axis=1) * has_letters,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    longest_ngram: int = 4,
    sampler: BoundedSampler = BoundedSampler(max_texts=6000, max_bytes=12 << 20),
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null language.

    Document frequencies and class priors are computed over all labelled rows. The weights are fitted on a sample
    drawn by ``sampler``, with 20% of that sample held out to calibrate the temperature.
    """
    labelled_df = docs.filter(as_column(language_col).isNotNull())
    features = NgramFeatures.fit(labelled_df, text_col, longest_ngram)
    label = as_column(language_col).cast("string").alias("label")
    sample = sampler.draw(
        labelled_df, text_col, labelled_df.select(*text_keys(text_col), label)
    )
    languages = tuple(sorted(sample.totals))
    if not languages:
        return LanguageModel(
            languages,
            features,
            np.zeros((0, NUM_FEATURES), np.float32),
            1.0,
            np.zeros(0),
        )

    texts, classes, is_holdout = _build_training_examples(
        sample.texts.toArrow(), languages
    )
    weights = optimizer.fit(
        texts.filter(~is_holdout),
        np.eye(len(languages))[classes[~is_holdout]],
        features,
    )
    holdout_texts = texts.filter(is_holdout)
    logits = [
        features(holdout_texts[rows]).dot(weights) for rows in chunks(holdout_texts)
    ]
    temperature = (
        fit_temperature(np.concatenate(logits), classes[is_holdout]) if logits else 1.0
    )
    total_counts = np.array([sample.totals[language] for language in languages])
    sample_counts = np.maximum(
        np.bincount(classes, minlength=len(languages)) / (1 + len(EXCERPT_WORDS)), 1
    )
    return LanguageModel(
        languages, features, weights, temperature, np.log(total_counts / sample_counts)
    )


def count_ngrams(texts: pa.Array, max_n: int) -> SparseRows:
    """Count each text's character n-grams after lowercasing and collapsing each run of non-letters to one space."""
    code_points, lengths = to_code_points([f" {text} " for text in texts.to_pylist()])
    chars = map_characters(code_points, _normalize_char, np.uint32)
    keep_mask = chars != _SPACE_CODE_POINT
    keep_mask[1:] |= chars[:-1] != _SPACE_CODE_POINT
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    chars = chars[keep_mask]
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[keep_mask]
    occurrences = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(max_n):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + chars[offset:]) * _HASH_MULTIPLIER
        within_text = rows[offset:] == rows[: len(hashes)]
        occurrences.append((rows[offset:][within_text], hashes[within_text]))
    return SparseRows.count(len(texts), occurrences)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss (Guo et al., ICML 2017).

    Label smoothing adds one pseudo-error. Without it, a sample with no errors would drive the temperature to zero.
    """
    smoothing = 1 / (len(classes) + 1)
    targets = (
        np.eye(logits.shape[1])[classes] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    candidates = np.geomspace(0.02, 50, 200)
    losses = [
        -(targets * np.log(softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _build_training_examples(
    sample: pa.Table, languages: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sampled texts and their excerpts, their class indices, and the calibration holdout mask."""
    texts = []
    classes = []
    is_holdout = []
    label_counts = dict.fromkeys(languages, 0)
    for row in sample.sort_by(
        [("text_key", "ascending"), ("label", "ascending")]
    ).to_pylist():
        words, rng = row["text"].split(), random.Random(row["text_key"])
        starts = [rng.randint(0, max(len(words) - size, 0)) for size in EXCERPT_WORDS]
        examples = [
            row["text"],
            *(
                " ".join(words[start : start + size])
                for start, size in zip(starts, EXCERPT_WORDS)
            ),
        ]
        label_counts[row["label"]] += 1
        texts += examples
        classes += [languages.index(row["label"])] * len(examples)
        is_holdout += [label_counts[row["label"]] % CALIBRATION_STRIDE == 0] * len(
            examples
        )
    return (
        pa.array(texts, pa.string()),
        np.array(classes, int),
        np.array(is_holdout, bool),
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )
