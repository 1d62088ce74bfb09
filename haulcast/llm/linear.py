"""Hashed sparse features and softmax regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulcast.llm.texts import segment_ids, segment_sums

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``, indexed by the same slice of ``features``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, num_rows: int, occurrences: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Count features from paired arrays of row indices and 32-bit hashes. Row indices must be below 16,384."""
        keys = np.concatenate(
            [
                (row.astype(np.uint32) << FEATURE_BITS)
                | (hashes >> (32 - FEATURE_BITS))
                for row, hashes in occurrences
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=np.uint32) << FEATURE_BITS
        )
        return cls(bounds, keys & (NUM_FEATURES - 1), counts.astype(np.float32))

    def unit_rows(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same features and the given ``values``, L2-normalized per row."""
        norms = np.sqrt(segment_sums(values * values, self.bounds)).astype(np.float32)
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        features = self.features.astype(np.intp)
        return np.stack(
            [segment_sums(row[features] * self.values, self.bounds) for row in weights],
            axis=1,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates and an elastic-net penalty.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1``, which keeps the model sparse.
    """

    rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    batch_rows: int = 32

    def fit(
        self,
        texts: pa.Array,
        targets: np.ndarray,
        featurize: Callable[[pa.Array], SparseRows],
    ) -> np.ndarray:
        """Train and return one row of weights per class. Each row of ``targets`` is one text's class probabilities."""
        rng = np.random.default_rng(0)
        order = rng.permutation(len(texts))
        batch_indices = [
            order[start : start + self.batch_rows]
            for start in range(0, len(order), self.batch_rows)
        ]
        batches = [
            (*_compact_features(featurize(texts.take(indices))), targets[indices])
            for indices in batch_indices
        ]
        z, sq_grads = np.zeros((2, targets.shape[1], NUM_FEATURES), np.float32)
        for _ in range(self.epochs):
            for batch_idx in rng.permutation(len(batches)):
                active, rows, batch_targets = batches[batch_idx]
                prev_z = z[:, active]
                prev_sq = sq_grads[:, active]
                weights = self._weights(prev_z, prev_sq)
                errors = (softmax(rows.dot(weights)) - batch_targets).T[
                    :, segment_ids(np.diff(rows.bounds))
                ]
                gradient = np.stack(
                    [
                        np.bincount(rows.features, error * rows.values, len(active))
                        for error in errors
                    ]
                )
                sq_grads[:, active] = new_sq = prev_sq + gradient**2
                z[:, active] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq) - np.sqrt(prev_sq)) / self.rate * weights
                )
        return self._weights(z, sq_grads)

    def _weights(self, z: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.damping + np.sqrt(sq_grads)) / self.rate + self.l2)


def _compact_features(rows: SparseRows) -> tuple[np.ndarray, SparseRows]:
    """Return the distinct features in ``rows``, and the rows with their features remapped to indices in that array."""
    active, indices = np.unique(rows.features, return_inverse=True)
    return active, rows._replace(features=indices.astype(np.int32))
