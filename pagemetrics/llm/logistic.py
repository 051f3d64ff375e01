"""Logistic regression on rows in memory, or on sums over rows kept elsewhere."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of a positive label for each row; the last weight is the bias."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights by Newton's method, with a squared penalty on all but the bias.
    Without rows, every chance is one half."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    shrink = np.full(len(weights), penalty)
    shrink[-1] = 1e-3
    for _ in range(steps):
        p = probability(x[:, :-1], weights)
        slope = x.T @ (p - y) + shrink * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The loss of some rows, its slope and its curvature, as one flat array. The
    arrays of parts add up to the array of the whole."""
    p = probability(x, weights)
    odds = x @ weights[:-1] + weights[-1]
    x = np.column_stack([x, np.ones(len(x))])
    curve = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[(np.logaddexp(0, odds) - y * odds).sum()], x.T @ (p - y), curve.ravel()])


def fit_by_sums(total: Callable, start: list[np.ndarray], penalty: float = 1.0, steps: int = 60) -> list[np.ndarray]:
    """The weights that ``fit`` finds, for several classifiers at once. ``total``
    takes the weights of each and returns the ``loss_sums`` of each over all its
    rows. A step that raises the loss is halved until it doesn't."""
    weights, held, moves, lowest = list(start), list(start), [0.0] * len(start), [np.inf] * len(start)
    for _ in range(steps):
        for i, sums in enumerate(total(weights)):
            n = len(weights[i])
            shrink = np.full(n, penalty)
            shrink[-1] = 1e-3
            loss = sums[0] + (shrink * weights[i] ** 2).sum() / 2
            if loss > lowest[i] + 1e-9 * abs(lowest[i]):
                moves[i] = moves[i] / 2
            else:
                held[i], lowest[i] = weights[i], loss
                moves[i] = np.linalg.solve(sums[1 + n :].reshape(n, n) + np.diag(shrink), sums[1 : 1 + n] + shrink * weights[i])
            weights[i] = held[i] - moves[i]
        if max(np.abs(move).max() for move in moves) < 1e-6:
            break
    return weights
