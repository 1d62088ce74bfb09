"""Toxicity scoring by compression distance, comparing a toxic and a non-toxic zstandard dictionary.

Nearly all words in a toxic document are non-toxic. Dictionaries trained on whole documents therefore differ
mostly by noise, and over a long window that noise outweighs an insult. So the windows here are short (a word
or a word stem), and the toxic dictionary is trained on the windows that distinguish toxic documents.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, greatest, lit, log, pmod

from haulcast.functions.values import as_column
from haulcast.llm.frames import store
from haulcast.llm.sampling import BoundedSampler, text_keys
from haulcast.llm.texts import (
    WORD_CHUNK_BYTES,
    WordCache,
    TokenizedTexts,
    to_list_array,
    filter_texts,
    map_texts,
    segment_ids,
    matrix_to_list_array,
)

STEM_LENGTHS = (5, 7)
# Score a document by its most toxic passage of this many words, so length neither dilutes nor inflates the score.
PASSAGE_WORDS = 256
# A window is toxic if it is this many times more frequent in toxic documents and the difference is significant.
TOXIC_LIFT = 10
# Repeated insults within a document are a signal, but cap the count so no single document can make a window toxic.
MAX_COUNT_PER_DOCUMENT = 4
CALIBRATION_STRIDE = 4
# Candidate thresholds for calibration: (minimum bytes saved, maximum bytes above a perfect match).
THRESHOLDS = tuple(product((4, 3, 5, 2, 6), (0, 1, 2, 4)))

_NUM_WINDOW_TYPES = 1 + len(STEM_LENGTHS)
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
# zstandard stores very short input uncompressed. Padding the window with zeros forces compression.
_FILLER_BYTES = bytes(24)
# Initial calibration weights for ``_build_features``: zero hits score as clean, and two hits as toxic.
_PRIOR_WEIGHTS = np.array([-3.0, 1.0, 2.5, 0.0])


@dataclass(frozen=True)
class CompressionDictionary:
    """A zstandard raw-content dictionary, and the compressed length of a window that it contains."""

    content: bytes
    matched_length: int = 0

    @classmethod
    def train(
        cls, ranked_windows: Sequence[str], size_bytes: int
    ) -> CompressionDictionary:
        """Fill ``size_bytes`` with the top-ranked windows. The best go last, where back-references are cheapest."""
        encoded = [
            window.encode()
            for window in ranked_windows
            if len(window.encode()) <= size_bytes // 16
        ]
        selected = encoded[
            : np.searchsorted(
                np.cumsum(list(map(len, encoded))), size_bytes, side="right"
            )
        ]
        content = b"\xff" * 8 + b"".join(reversed(selected)) + b"\xff" * 8
        return cls(
            content,
            (
                int(np.quantile(cls(content).lengths(selected), 0.9, method="lower"))
                if selected
                else 0
            ),
        )

    def lengths(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the compressed length of each window."""
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            min_match=4,
            search_log=6,
            hash_log=16,
            chain_log=16,
            window_log=19,
        )
        dictionary = zstandard.ZstdCompressionDict(
            self.content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        return np.fromiter(
            (len(compress(window + _FILLER_BYTES)) for window in windows),
            np.int64,
            len(windows),
        )


@dataclass(frozen=True)
class DictionaryPair:
    """The toxic and non-toxic dictionaries whose compressed lengths are compared."""

    toxic: CompressionDictionary
    ordinary: CompressionDictionary

    def hits(
        self, words: pa.Array, thresholds: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return, for each threshold and word, whether any of the word's windows is classified as toxic."""
        encoded = _build_windows(words).dictionary_encode()
        windows = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        min_saving, max_excess = np.array(thresholds).T[:, :, None]
        toxic_lengths = self.toxic.lengths(windows)
        is_hit = toxic_lengths <= self.toxic.matched_length + max_excess
        is_candidate = is_hit.any(axis=0)
        is_hit[:, is_candidate] &= (
            self.ordinary.lengths(windows[is_candidate]) - toxic_lengths[is_candidate]
            >= min_saving
        )
        return (
            is_hit[:, encoded.indices.to_numpy()]
            .reshape(len(thresholds), _NUM_WINDOW_TYPES, len(words))
            .any(axis=1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A dictionary pair, the threshold for a toxic window, and logistic weights that map hit counts to a score."""

    contrast: DictionaryPair
    threshold: tuple[int, int]
    weights: np.ndarray

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, toxicity probability (``score``) and ``toxic_words`` count in its most toxic passage.

        Runs in a single pass without a shuffle. Only the text affects the score, and it is never truncated.

        Edge cases: a null text or one without words scores 0. A model trained without toxic texts flags nothing.
        Duplicate rows and null ids are scored like any other row, and an empty input gives an empty result.
        """
        schema = "score double, toxic_words long"
        return map_texts(
            docs,
            text_col,
            [id_col],
            self._scorer(docs.sparkSession),
            schema,
            WORD_CHUNK_BYTES,
        )

    def keep_clean(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that score below 0.5, with all their columns. Runs in a single pass without a shuffle."""
        scorer = self._scorer(docs.sparkSession)
        return filter_texts(
            docs, text_col, lambda texts: scorer(texts)[0] < 0.5, WORD_CHUNK_BYTES
        )

    def _scorer(self, spark: SparkSession) -> Callable[[pa.Array], tuple]:
        is_toxic = WordCache(
            spark,
            lambda words: pa.array(self.contrast.hits(words, [self.threshold])[0]),
        )

        def score_batch(texts: pa.Array) -> tuple:
            words = _normalize_words(texts)
            max_hits = _max_passage_hits(
                is_toxic(words.vocabulary).to_numpy(zero_copy_only=False), words
            )
            return (
                _sigmoid(_build_features(max_hits, words.counts) @ self.weights)
                * (words.counts > 0),
                max_hits,
            )

        return score_batch


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    dictionary_bytes: int = 32 << 10,
    sampler: BoundedSampler = BoundedSampler(max_texts=30_000, max_bytes=96 << 20),
) -> ToxicityModel:
    """Fit a model on a sample of the documents, joined by id to ``labels`` of toxic (1) or non-toxic (0).

    The threshold and weights are calibrated on a held-out quarter of the sample, using dictionaries trained on
    the rest. The final dictionaries are trained on the full sample. The sampled texts stay on the executors.

    Edge cases: rows with a null id or label are ignored, and duplicate labelled texts count once. A text with
    conflicting labels is one example of each class, so it cannot by itself make any of its words toxic.
    """
    labels_df = labels.select(
        as_column(id_col).alias("id"),
        (as_column(label_col).cast("int") == 1).alias("label"),
    )
    keyed_df = docs.select(as_column(id_col).alias("id"), *text_keys(text_col))
    sample = sampler.draw(docs, text_col, keyed_df.join(labels_df.distinct(), "id"))
    examples = store(
        sample.texts.withColumn("held_back", pmod("text_key", CALIBRATION_STRIDE) == 0)
    )
    windows_df = map_texts(
        examples,
        "text",
        ["label", "held_back"],
        _extract_training_windows,
        "windows array<string>",
    )
    occurrences = windows_df.select(
        "label", "held_back", explode("windows").alias("window")
    )
    counts = store(
        occurrences.groupBy("window").agg(
            count_if("label").alias("toxic"),
            count_if(~col("label")).alias("ordinary"),
            count_if(col("label") & ~col("held_back")).alias("toxic_seen"),
            count_if(~col("label") & ~col("held_back")).alias("ordinary_seen"),
        )
    )
    calibration_pair = _train_dictionaries(
        counts.selectExpr("window", "toxic_seen AS toxic", "ordinary_seen AS ordinary"),
        dictionary_bytes,
    )
    threshold, weights = _calibrate(
        calibration_pair, examples.filter("held_back"), sample.totals
    )
    return ToxicityModel(
        _train_dictionaries(counts, dictionary_bytes), threshold, weights
    )


def _train_dictionaries(counts: DataFrame, size_bytes: int) -> DictionaryPair:
    """Train both dictionaries from the counts of each ``window`` in ``toxic`` and ``ordinary`` documents."""
    toxic = col("toxic")
    ordinary = col("ordinary")
    totals = counts.agg(
        F.sum(toxic), F.sum(ordinary), count_if(toxic + ordinary > 2)
    ).first()
    toxic_total, ordinary_total, num_tested = (1 + (value or 0) for value in totals)
    toxic_rate = toxic_total / (toxic_total + ordinary_total)
    window_count = greatest(toxic + ordinary, lit(1))
    observed_and_expected = (
        (toxic, toxic_rate * window_count),
        (ordinary, (1 - toxic_rate) * window_count),
    )
    log_likelihood_ratio = sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in observed_and_expected
    )
    # Multiple-testing correction: about one tested window reaches this log-likelihood ratio by chance alone.
    is_significant = (log_likelihood_ratio >= max(math.log(num_tested) - 2, 2)) & (
        toxic > MAX_COUNT_PER_DOCUMENT
    )
    toxic_windows = counts.filter(
        is_significant & (toxic / toxic_total >= TOXIC_LIFT * ordinary / ordinary_total)
    )

    def build_dictionary(windows: DataFrame, count_col: str) -> CompressionDictionary:
        top_windows = windows.orderBy(desc(count_col), "window").limit(size_bytes // 4)
        return CompressionDictionary.train(
            [row.window for row in top_windows.select("window").collect()], size_bytes
        )

    return DictionaryPair(
        build_dictionary(toxic_windows, "toxic"),
        build_dictionary(counts.filter(ordinary > 0), "ordinary"),
    )


def _calibrate(
    contrast: DictionaryPair, examples: DataFrame, class_counts: dict
) -> tuple[tuple[int, int], np.ndarray]:
    """Return the threshold and weights that minimize log loss, reweighted to the full table's class balance."""
    schema = "words long, worst array<long>"
    results = map_texts(
        examples,
        "text",
        ["text_key", "label"],
        partial(_evaluate_thresholds, contrast),
        schema,
    ).toArrow()
    results = results.sort_by([("text_key", "ascending"), ("label", "ascending")])
    labels = results["label"].to_numpy()
    word_counts = results["words"].to_numpy()
    max_hits = pc.list_flatten(results["worst"]).to_numpy().reshape(-1, len(THRESHOLDS))
    class_priors = np.array(
        [class_counts.get(False, 0), class_counts.get(True, 0)]
    ) / max(sum(class_counts.values()), 1)
    sample_weights = (
        len(labels) * class_priors / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels.astype(int)]
    fits = [
        _fit_logistic(_build_features(column, word_counts), labels, sample_weights)
        for column in max_hits.T
    ]
    best_idx = int(np.argmin([loss for loss, _ in fits]))
    return THRESHOLDS[best_idx], fits[best_idx][1]


def _evaluate_thresholds(contrast: DictionaryPair, texts: pa.Array) -> tuple:
    words = _normalize_words(texts)
    max_hits = [
        _max_passage_hits(hits, words)
        for hits in contrast.hits(words.vocabulary, THRESHOLDS)
    ]
    return words.counts, matrix_to_list_array(np.stack(max_hits, axis=1))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression by damped Newton steps, with weak L2 regularization toward the prior weights."""
    weights, l2_penalty = _PRIOR_WEIGHTS.copy(), 0.2
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).sum())
    return (
        float(
            sample_weights
            @ np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights))
        ),
        weights,
    )


def _build_features(max_hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, hit indicator, log hit count, and a term for hits in short passages."""
    brevity = np.log(PASSAGE_WORDS / np.clip(word_counts, 1, PASSAGE_WORDS))
    return np.stack(
        [
            np.ones(len(max_hits)),
            max_hits > 0,
            np.log1p(max_hits),
            (max_hits > 0) * brevity,
        ],
        axis=1,
    )


def _max_passage_hits(hits: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return each text's maximum hits in ``PASSAGE_WORDS`` consecutive words. ``hits`` is a vocabulary mask."""
    positions = np.flatnonzero(hits[words.codes])
    text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
    passage_hits = np.searchsorted(
        positions, np.minimum(positions + PASSAGE_WORDS, words.bounds[text_idx + 1])
    ) - np.arange(len(positions))
    max_hits = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_hits, text_idx, passage_hits)
    return max_hits


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, stripped of leading and trailing punctuation."""
    words = TokenizedTexts.of(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.bounds
    )


def _build_windows(words: pa.Array) -> pa.Array:
    """Return all words padded with spaces, then the bracketed stems of each length. A short word is its own stem."""
    words = words.cast(pa.string())
    windows_by_type = [pc.binary_join_element_wise(" ", words, " ", "")]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            "[", pc.utf8_slice_codeunits(words, 0, stem_length), "]", ""
        )
        windows_by_type.append(
            pc.if_else(
                pc.greater(pc.utf8_length(words), stem_length),
                stems,
                windows_by_type[0],
            )
        )
    return pa.concat_arrays(windows_by_type)


def _extract_training_windows(texts: pa.Array) -> tuple:
    """Return each text's windows, with repeats capped. A word that is its own stem is not counted again as a stem."""
    words = _normalize_words(texts)
    windows = _build_windows(words.vocabulary).dictionary_encode()
    codes = windows.indices.to_numpy().reshape(_NUM_WINDOW_TYPES, -1)[:, words.codes]
    is_counted = codes != codes[0]
    is_counted[0] = True
    pairs, occurrences = np.unique(
        (segment_ids(words.counts) << 32 | codes)[is_counted], return_counts=True
    )
    pairs = np.repeat(pairs, np.minimum(occurrences, MAX_COUNT_PER_DOCUMENT))
    return (
        to_list_array(
            windows.dictionary.take(pairs & 0xFFFFFFFF),
            np.bincount(pairs >> 32, minlength=len(texts)),
        ),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
