"""Logistic regression on a bounded sample, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def logit(p: np.ndarray, least: float = 1e-4) -> np.ndarray:
    p = np.clip(p, least, 1 - least)
    return np.log(p / (1 - p))


def fit_dense(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of the columns of ``x`` by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (y - p) - ridge * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class SparseRows:
    """Rows of present features, as one array with the start of each row."""

    def __init__(self, rows: list[np.ndarray]):
        self.features = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n = len(rows)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.features], self.n)


def fit_sparse(x: SparseRows, extra: np.ndarray, y: np.ndarray, n_features: int, ridge: float = 0.05, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights of present features and of the dense columns ``extra``, by Adam."""
    w, v = np.zeros(n_features), np.zeros(extra.shape[1])
    state = [np.zeros(n_features + len(v)), np.zeros(n_features + len(v))]
    for t in range(1, steps + 1):
        off = sigmoid(x.sums(w) + extra @ v) - y
        slope = np.r_[np.bincount(x.features, off[x.row], n_features) + ridge * w, extra.T @ off + ridge * v] / max(1, len(y))
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        step = 0.1 * (state[0] / (1 - 0.9**t)) / (np.sqrt(state[1] / (1 - 0.99**t)) + 1e-8)
        w, v = w - step[:n_features], v - step[n_features:]
    return w, v
