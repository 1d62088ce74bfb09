"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labeling functions vote on every document. Expectation-maximisation estimates the reliability of each
(Dawid and Skene, 1979), and the resulting soft labels train a linear classifier on hashed words and word shapes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, broadcast

from haulcast.llm.frames import store
from haulcast.llm.linear import Ftrl, SparseRows, softmax
from haulcast.llm.sampling import BoundedSampler, text_keys
from haulcast.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    chunks,
    to_code_points,
    map_characters,
    map_texts,
    segment_ids,
    matrix_to_list_array,
    segment_sums,
    splitmix64,
)
from haulcast.runtime import collect_bounded

BAD, GOOD, ABSTAIN = 0, 1, 2
# n labeling functions produce at most 3**n distinct vote patterns, so this limit supports twelve functions.
MAX_VOTE_PATTERNS = 3**12

# Prior pseudo-counts for each labeling function's votes on bad and good documents. They prevent label switching.
_PRIOR_VOTES = np.array([[2.0, 1.0, 1.0], [0.1, 2.9, 1.0]])


class LabelingFunction(NamedTuple):
    """Votes good if a metric from ``compute_text_metrics`` is within ``good``, and bad if it is outside ``tolerable``.

    Abstains otherwise, and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        is_good, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.good, self.tolerable)
        )
        return np.select(
            [metrics["words"] < self.min_words, is_good, ~is_tolerable],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


PROSE_LABELING_FUNCTIONS = (
    LabelingFunction("words_with_symbols", good=(0, 0.05), tolerable=(0, 0.25)),
    LabelingFunction("well_formed_words", good=(0.9, 1), tolerable=(0.7, 1)),
    LabelingFunction("letters", good=(0.9, 1), tolerable=(0.75, 1), min_words=3),
    LabelingFunction("shouted_words", good=(0, 0.05), tolerable=(0, 0.5)),
    LabelingFunction(
        "fresh_lower_case_words", good=(0.6, 1), tolerable=(0.48, 1), min_words=8
    ),
    LabelingFunction(
        "short_words", good=(0.15, 0.6), tolerable=(0.05, 0.85), min_words=25
    ),
    LabelingFunction(
        "sentence_ends", good=(0.02, 0.3), tolerable=(0.005, 0.5), min_words=50
    ),
    LabelingFunction(
        "stuttered_words", good=(0, 0.05), tolerable=(0, 0.3), min_words=2
    ),
    LabelingFunction("echoed_words", good=(0, 0.05), tolerable=(0, 0.25), min_words=4),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors for bad and good documents, and each labeling function's vote probabilities per class."""

    priors: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
    ) -> LabelModel:
        """Run EM on the distinct vote patterns, weighted by ``counts``, until the likelihood converges."""
        one_hot_votes = np.eye(3)[votes]
        initial_bad_prob = 1 - 0.5 ** (votes == BAD).sum(axis=1)
        posteriors = np.stack([initial_bad_prob, 1 - initial_bad_prob], axis=1)
        prev_log_likelihood = -np.inf
        while True:
            class_counts = posteriors * counts[:, None]
            vote_counts = (
                np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                (class_counts.sum(axis=0) + 1) / (class_counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            log_joint = model._log_joint(votes)
            log_prior = (_PRIOR_VOTES * np.log(model.confusion)).sum() + np.log(
                model.priors
            ).sum()
            log_likelihood = (counts @ np.logaddexp(*log_joint.T) + log_prior) / (
                counts.sum() + 1
            )
            if log_likelihood - prev_log_likelihood <= tolerance:
                return model
            posteriors = softmax(log_joint)
            prev_log_likelihood = log_likelihood

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        joint_probs = self.confusion[:, :, :ABSTAIN] * self.priors[:, None]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of bad and good for each row of votes."""
        return softmax(self._log_joint(votes))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        return np.log(self.priors) + np.einsum(
            "plv,lcv->pc", np.eye(3)[votes], np.log(self.confusion)
        )


@dataclass(frozen=True)
class QualityModel:
    """The labeling functions, the fitted label model, and the classifier's weights for the bad and good classes."""

    labellers: tuple[LabelingFunction, ...]
    label_model: LabelModel
    weights: np.ndarray

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, its predicted probability of being good as ``score``, and ``keep`` (score >= 0.5).

        Runs in a single pass with no shuffle. The score depends only on the text, which is never truncated.

        Edge cases: null or blank texts score 0. A model fitted on no text scores all other texts 0.5. Duplicate
        rows and null ids are scored normally, and empty input gives an empty result.
        """
        return map_texts(
            docs, text_col, [id_col], self._score, "score double, keep boolean"
        )

    def _score(self, texts: pa.Array) -> tuple:
        features = hashed_features(texts)
        scores = softmax(features.dot(self.weights))[:, GOOD] * (
            np.diff(features.bounds) > 0
        )
        return scores, scores >= 0.5


def fit_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    labellers: Sequence[LabelingFunction] = PROSE_LABELING_FUNCTIONS,
    sampler: BoundedSampler = BoundedSampler(max_texts=10_000, max_bytes=24 << 20),
    optimizer: Ftrl = Ftrl(rate=0.5, damping=1.0, epochs=6),
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the classifier on a sample from ``sampler``."""
    vote_fn = partial(cast_votes, labellers)
    key_cols = text_keys(text_col)
    votes_df = map_texts(
        docs,
        text_col,
        key_cols,
        lambda texts: [matrix_to_list_array(vote_fn(texts))],
        "votes array<int>",
    )
    votes_df = store(votes_df).filter(array_min("votes") != ABSTAIN)
    pattern_counts = votes_df.groupBy("votes").count().orderBy("votes")
    patterns = collect_bounded(pattern_counts, MAX_VOTE_PATTERNS, "patterns of votes")
    votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, len(labellers))
    label_model = LabelModel.fit(votes, patterns["count"].to_numpy())

    pattern_labels = pa.table(
        {
            "votes": patterns["votes"],
            "label": label_model.posterior(votes).argmax(axis=1),
        }
    )
    labelled_df = votes_df.join(
        broadcast(docs.sparkSession.createDataFrame(pattern_labels)), "votes"
    )
    texts = (
        sampler.draw(docs, text_col, labelled_df)
        .texts.toArrow()
        .sort_by("text_key")["text"]
        .combine_chunks()
    )
    soft_labels = np.concatenate(
        [
            np.zeros((0, 2)),
            *(label_model.posterior(vote_fn(texts[rows])) for rows in chunks(texts)),
        ]
    )
    return QualityModel(
        tuple(labellers),
        label_model,
        optimizer.fit(texts, soft_labels, hashed_features),
    )


def cast_votes(labellers: Sequence[LabelingFunction], texts: pa.Array) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    metrics = compute_text_metrics(texts)
    return np.stack([labeller.vote(metrics) for labeller in labellers], axis=1).astype(
        np.int32
    )


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's word count (``words``), letter ratio (``letters``) and fraction of words per category."""
    words = TokenizedTexts.of(texts)
    shapes = _WordShapes.of(words.vocabulary)
    repeats_lag1 = _is_repeated_word(words, 1)
    repeats_lag2 = _is_repeated_word(words, 2)
    is_lowercase = shapes.small == shapes.length - np.isin(
        shapes.last, (_CharClass.STOP, _CharClass.PAUSE)
    )
    is_lowercase &= shapes.small > 0

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[words.codes], words.bounds)

    category_counts = {
        "words_with_symbols": sum_per_text(shapes.symbols > 0),
        "well_formed_words": sum_per_text(
            (shapes.letters > 0)
            & (shapes.symbols == 0)
            & (shapes.length - shapes.letters <= 1)
        ),
        "shouted_words": sum_per_text((shapes.letters > 1) & (shapes.small == 0)),
        "short_words": sum_per_text(is_lowercase & (shapes.letters <= 3)),
        "sentence_ends": sum_per_text(
            (shapes.last == _CharClass.STOP) & (shapes.letters == shapes.length - 1)
        ),
        "fresh_lower_case_words": segment_sums(
            is_lowercase[words.codes] & ~repeats_lag1, words.bounds
        ),
        "stuttered_words": segment_sums(repeats_lag1, words.bounds),
        "echoed_words": segment_sums(repeats_lag2, words.bounds),
    }
    metrics = {
        name: count / np.maximum(words.counts, 1)
        for name, count in category_counts.items()
    }
    return metrics | {
        "words": words.counts,
        "letters": sum_per_text(shapes.letters)
        / np.maximum(sum_per_text(shapes.length), 1),
    }


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return hashed counts of words, word shapes and shape bigrams, with each row normalised to unit length."""
    words = TokenizedTexts.of(texts)
    shapes = (
        _WordShapes.of(words.vocabulary).shapes()[words.codes] * 4
        + _is_repeated_word(words, 1) * 2
        + _is_repeated_word(words, 2)
    )
    shapes = splitmix64(shapes.astype(np.uint64) + np.uint64(1))
    rows = segment_ids(words.counts)
    in_same_text = rows[1:] == rows[:-1]
    bigrams = splitmix64(shapes[:-1] * np.uint64(3) + shapes[1:])[in_same_text]
    occurrences = [
        (rows, words.hashes()),
        (rows, shapes),
        (rows[1:][in_same_text], bigrams),
    ]
    counts = SparseRows.count(
        len(texts), [(row, hashes.astype(np.uint32)) for row, hashes in occurrences]
    )
    return counts.unit_rows(counts.values)


class _CharClass(IntEnum):
    SMALL = 0
    CAPITAL = 1
    DIGIT = 2
    STOP = 3
    PAUSE = 4
    SYMBOL = 5


def _sign(character: str) -> _CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CharClass.CAPITAL if category == "Lu" else _CharClass.SMALL
    if category[0] == "N":
        return _CharClass.DIGIT
    if character in ".!?…。！？":
        return _CharClass.STOP
    return (
        _CharClass.PAUSE
        if category[0] == "P" and character not in "#%&*@\\_{}"
        else _CharClass.SYMBOL
    )


class _WordShapes(NamedTuple):
    """Per-word length, character class counts, and the classes of the first and last characters."""

    length: np.ndarray
    letters: np.ndarray
    small: np.ndarray
    symbols: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _WordShapes:
        code_points, lengths = to_code_points(words.to_numpy(zero_copy_only=False))
        char_classes = map_characters(code_points, _sign, np.uint8)
        offsets = lengths_to_offsets(lengths)
        masks = (
            char_classes <= _CharClass.CAPITAL,
            char_classes == _CharClass.SMALL,
            char_classes == _CharClass.SYMBOL,
        )
        counts = [segment_sums(mask, offsets).astype(np.int64) for mask in masks]
        return cls(
            lengths, *counts, char_classes[offsets[:-1]], char_classes[offsets[1:] - 1]
        )

    def shapes(self) -> np.ndarray:
        """Encode each word's shape as a language-independent integer id."""
        features = (
            self.first,
            self.last,
            self.small > 0,
            np.minimum(self.length - self.letters, 2),
            self.letters > 3,
        )
        return np.ravel_multi_index(
            [feature.astype(np.intp) for feature in features],
            (len(_CharClass), len(_CharClass), 2, 3, 2),
        )


def _is_repeated_word(words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return a mask of the words that equal the word ``lag`` positions earlier in the same text."""
    word_keys = segment_ids(words.counts) << 32 | words.codes
    is_repeat = np.zeros(len(word_keys), bool)
    is_repeat[lag:] = word_keys[lag:] == word_keys[:-lag]
    return is_repeat
