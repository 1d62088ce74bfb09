"""Plain in-memory versions of feature preparation and logistic regression, to compare the jobs with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from haulcast.schemas import (
    CONTINUOUS_FEATURES,
    PASSTHROUGH_FEATURES,
    CATEGORICAL_FEATURES,
)


@dataclass
class FeatureMatrix:
    """The trips that have all inputs, by id, with their features. Unlabelled trips have no ``split``."""

    trips: pd.DataFrame
    features: pd.DataFrame

    def part(self, split: str) -> tuple[np.ndarray, np.ndarray]:
        chosen = self.trips["split"] == split
        return self.features[chosen].to_numpy(), self.trips["delay"][chosen].to_numpy()


def prepare(folder: str) -> FeatureMatrix:
    trips = (
        pd.read_parquet(f"{folder}/training_trips.parquet")
        .set_index("unique_id")
        .sort_index()
    )
    trips = trips.dropna(
        subset=[*CONTINUOUS_FEATURES, *PASSTHROUGH_FEATURES, *CATEGORICAL_FEATURES]
    )
    arrival = trips["estimated_arrival"].where(trips["delay"].isin([0, 1]))
    periods = [arrival <= "2019-01-30", arrival <= "2019-02-07", arrival.notna()]
    trips = trips.assign(split=np.select(periods, ["train", "validation", "test"], ""))
    train = trips[trips["split"] == "train"]
    columns = {
        c: (trips[c] - train[c].mean()) / (train[c].std(ddof=0) or 1)
        for c in CONTINUOUS_FEATURES
    }
    columns |= {c: trips[c] for c in PASSTHROUGH_FEATURES}
    columns |= {
        f"{c}_{value}": trips[c] == value
        for c in CATEGORICAL_FEATURES
        for value in sorted(set(train[c]))
    }
    return FeatureMatrix(trips, pd.DataFrame(columns).astype(float))


def probability(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """The last coefficient is the intercept."""
    return np.exp(-np.logaddexp(0, -(x @ beta[:-1] + beta[-1])))


def logistic_objective(
    x: np.ndarray, y: np.ndarray, beta: np.ndarray, c: float, penalty: str, weights=1.0
) -> float:
    margin = x @ beta[:-1] + beta[-1]
    size = (
        np.abs(beta[:-1]).sum() if penalty == "l1" else np.square(beta[:-1]).sum() / 2
    )
    return size + c * np.sum(weights * (np.logaddexp(0, margin) - y * margin))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, c: float, penalty: str = "l2", weights=1.0
) -> np.ndarray:
    """Damped Newton steps. The L1 penalty is replaced at each step by the parabola that touches it."""
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(design.shape[1])
    for step in range(400):
        ridge = (
            1 / (np.abs(beta) + 1e-9)
            if penalty == "l1" and step > 3
            else np.ones(len(beta))
        )
        ridge[-1] = 0
        p = probability(x, beta)
        gradient = c * design.T @ (weights * (p - y)) + ridge * beta
        hessian = c * (design.T * (weights * p * (1 - p))) @ design + np.diag(ridge)
        change = np.linalg.solve(hessian, gradient)
        beta -= change / max(1, np.abs(change).max() / 2)
        if step > 4 and gradient @ change < 1e-6:
            break
    return beta


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    late = labels == 1
    return (scores.rank()[late].mean() - (late.sum() + 1) / 2) / (~late).sum()
