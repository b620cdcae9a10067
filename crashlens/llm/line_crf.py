"""A linear-chain conditional random field with two labels.

Label 1 is content, label 0 boilerplate. A line's features move its label, and
the labels of neighbouring lines move each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Longer training sequences are cut into parts of so many lines.
TRAINING_LINES = 32


@dataclass(frozen=True)
class LineCrf:
    """``weights`` score content against boilerplate; ``moves[a][b]`` scores b after a."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels of many sequences (Viterbi).

        Sequence i has the lines from ``first[i]`` to ``first[i + 1]``.
        """
        scores = (features @ np.array(self.weights)).tolist()
        (stay0, to1), (to0, stay1) = self.moves
        labels = np.zeros(len(scores), np.int8)
        for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if start == stop:
                continue
            zero, one, back = 0.0, scores[start], []
            for score in scores[start + 1 : stop]:
                from0, from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
                back.append((from0, from1))
                zero, one = (one + to0 if from0 else zero + stay0), (one + stay1 if from1 else zero + to1) + score
            label = one >= zero
            labels[stop - 1] = label
            for at in range(stop - 2, start - 1, -1):
                label = back[at - start][label]
                labels[at] = label
        return labels


def _padded(sequences: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [(x[i : i + TRAINING_LINES], y[i : i + TRAINING_LINES]) for x, y in sequences for i in range(0, len(x), TRAINING_LINES)]
    longest = max(len(x) for x, _ in parts)
    features = np.zeros((longest, len(parts), parts[0][0].shape[1]))
    labels, real = np.zeros((longest, len(parts)), int), np.zeros((longest, len(parts)), bool)
    for i, (x, y) in enumerate(parts):
        features[: len(x), i], labels[: len(x), i], real[: len(x), i] = x, y, True
    return features, labels, real


def fit(sequences: Sequence[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineCrf:
    """Fit by gradient ascent on the likelihood of (features, labels) sequences.

    Both labels weigh the same in total, however rare one is.
    """
    features, labels, real = _padded(sequences)
    n, width = real.sum(), features.shape[2]
    share = np.clip((labels * real).sum() / n, 0.01, 0.99)
    # A sequence weighs by the mean weight of its labels.
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * real
    weigh = weigh.sum(0) / real.sum(0)
    both = real[1:] & real[:-1]
    seen = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            seen[a, b] = ((labels[:-1] == a) & (labels[1:] == b) & both).astype(float).sum(0) @ weigh
    theta, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        moves = theta[width:].reshape(2, 2)
        unary = np.stack([np.zeros(real.shape), features @ theta[:width]], -1)
        # Forward and backward sums in log space; padding leaves them unchanged.
        forward, backward = np.empty_like(unary), np.zeros_like(unary)
        forward[0] = unary[0]
        for t in range(1, len(real)):
            step_on = np.logaddexp(forward[t - 1, :, 0, None] + moves[0], forward[t - 1, :, 1, None] + moves[1]) + unary[t]
            forward[t] = np.where(real[t, :, None], step_on, forward[t - 1])
        for t in range(len(real) - 2, -1, -1):
            ahead = unary[t + 1] + backward[t + 1]
            step_on = np.logaddexp(ahead[:, 0, None] + moves[:, 0], ahead[:, 1, None] + moves[:, 1])
            backward[t] = np.where(real[t + 1, :, None], step_on, 0)
        total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        content = np.exp(forward[..., 1] + backward[..., 1] - total) * real
        slope = np.empty_like(theta)
        slope[:width] = np.einsum("ts,tsf->f", (labels * real - content) * weigh, features)
        expected = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair = forward[:-1, :, a] + moves[a, b] + unary[1:, :, b] + backward[1:, :, b] - total
                expected[a, b] = (np.exp(pair) * both).sum(0) @ weigh
        slope[width:] = (seen - expected).ravel()
        slope = slope / n - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    found = theta[width:].reshape(2, 2).tolist()
    return LineCrf(tuple(theta[:width].tolist()), (tuple(found[0]), tuple(found[1])))
