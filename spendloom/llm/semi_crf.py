"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling selects disjoint segments of a text and assigns each a label. Its score is the sum of its segments' feature
weights for their labels, plus a transition weight wherever one segment directly follows another. Tokens outside all
segments score 0. Because a feature can depend on a whole segment, boundaries and labels are predicted jointly.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.sparse import sum_by_column

FEATURE_BITS = 18
LEARNING_RATE = 0.5
FIRST_DAMPING = 0.5
NEGLIGIBLE = 1e-4
_LOG_ZERO = -1e30


@dataclass(frozen=True)
class Segments:
    """Candidate segments. Segment ``i`` covers ``[starts[i], stops[i])`` and has the hashed ``features[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters. ``weights`` is indexed by (feature, label) and ``transitions`` by (previous label, label)."""

    labels: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def viable(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate segment and label indices, pruning pairs that can't improve any labelling's score."""
        return np.nonzero(
            scores + sum(self.transitions.max(axis, initial=0) for axis in (0, 1)) > 0
        )

    def best_labelling(
        self, candidates: list[tuple[int, int, int, float]]
    ) -> list[int]:
        """Viterbi-decode ``start, stop, label, score`` candidates and return the selected indices, left to right."""
        by_stop = sorted(
            range(len(candidates)), key=lambda index: -candidates[index][1]
        )
        path_scores = {}
        backpointers = {}
        ending_at = defaultdict(list)
        best_prefix = (0.0, -1)
        for index in sorted(range(len(candidates)), key=candidates.__getitem__):
            start, stop, label, score = candidates[index]
            while candidates[by_stop[-1]][1] < start:
                best_prefix = max(
                    best_prefix, (path_scores[by_stop[-1]], by_stop.pop())
                )
            adjacent = (
                (path_scores[i] + self.transitions[candidates[i][2], label], i)
                for i in ending_at[start]
            )
            prefix_score, backpointers[index] = max([best_prefix, *adjacent])
            path_scores[index] = prefix_score + score
            ending_at[stop].append(index)
        path, (_, index) = [], max([(0.0, -1), *zip(path_scores.values(), path_scores)])
        while index >= 0:
            path.append(index)
            index = backpointers[index]
        return path[::-1]

    def expectations(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each (segment, label) pair and the expected count of each transition.

        Segments must be sorted by start. Overlapping or adjacent segments form a run, and runs are independent.
        """
        max_stops = np.maximum.accumulate(segments.stops)
        new_run = np.append(True, segments.starts[1:] > max_stops[:-1])
        run_ids = np.cumsum(new_run) - 1
        lengths = max_stops[np.roll(new_run, -1)] - segments.starts[new_run]
        # Reindex positions so that the runs are contiguous, dropping the gaps between them.
        offsets = lengths_to_offsets(lengths + 1)
        starts = segments.starts - segments.starts[new_run][run_ids] + offsets[run_ids]
        sizes = segments.stops - segments.starts
        scores = self.scores(segments.features)

        alpha_end, alpha_start, totals = _forward(
            starts + sizes, sizes, scores, self.transitions, lengths
        )
        beta = _forward(
            offsets[-1] - 1 - starts, sizes, scores, self.transitions.T, lengths[::-1]
        )
        beta_start = beta[0][::-1]
        beta_end = beta[1][::-1]
        log_z = np.repeat(totals[offsets[1:] - 1], lengths + 1)
        marginals = np.exp(
            alpha_start[starts]
            + scores
            + beta_end[starts + sizes]
            - log_z[starts, None]
        )
        return marginals, np.exp(
            (alpha_end - log_z[:, None])[:, :, None]
            + self.transitions
            + beta_start[:, None]
        ).sum(axis=0)


def fit_semi_crf(
    labels: np.ndarray, batches: Iterable[tuple[Segments, np.ndarray]]
) -> SemiCrf:
    """Maximise the likelihood with AdaGrad. Each batch holds candidates and their gold label indices (-1 for none)."""
    model = SemiCrf(
        labels,
        np.zeros((1 << FEATURE_BITS, len(labels)), np.float32),
        np.zeros((len(labels),) * 2),
    )
    grad_sq_sum, transition_grad_sq_sum = (
        np.full_like(p, FIRST_DAMPING) for p in (model.weights, model.transitions)
    )
    for segments, targets in batches:
        if not len(targets):
            continue
        score_grad, transition_grad = model.expectations(segments)
        gold = np.flatnonzero(targets >= 0)
        score_grad[gold, targets[gold]] -= 1
        is_adjacent = segments.stops[gold[:-1]] == segments.starts[gold[1:]]
        np.subtract.at(
            transition_grad,
            (targets[gold[:-1]][is_adjacent], targets[gold[1:]][is_adjacent]),
            1,
        )

        active_segments = np.flatnonzero(np.abs(score_grad).max(axis=1) > NEGLIGIBLE)
        feature_grad = np.repeat(
            score_grad[active_segments], segments.features.shape[1], axis=0
        )
        feature_ids, weight_grad = sum_by_column(
            segments.features[active_segments].ravel(), feature_grad
        )
        grad_sq_sum[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            LEARNING_RATE * weight_grad / np.sqrt(grad_sq_sum[feature_ids])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model


def _forward(
    stops: np.ndarray,
    sizes: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log forward scores at each position: per label ending there, per label starting there, and overall."""
    offsets = lengths_to_offsets(lengths + 1)
    lookback = np.arange(1, sizes.max() + 1)
    lattice = np.full((offsets[-1], len(lookback), len(transitions)), _LOG_ZERO)
    lattice[stops, sizes - 1] = scores
    alpha_end = np.full_like(lattice[:, 0], _LOG_ZERO)
    alpha_start = np.zeros_like(lattice[:, 0])
    totals = np.zeros(len(lattice))
    for step in range(1, lengths.max() + 1):
        positions = offsets[:-1][lengths >= step] + step
        outside = totals[positions - 1]
        alpha_end[positions] = inside = _logsumexp(
            alpha_start[positions[:, None] - lookback] + lattice[positions]
        )
        totals[positions] = np.logaddexp(outside, _logsumexp(inside))
        alpha_start[positions] = np.logaddexp(
            outside[:, None], _logsumexp(inside[:, :, None] + transitions)
        )
    return alpha_end, alpha_start, totals


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=1)
    return max_values + np.log(np.exp(log_values - max_values[:, None]).sum(axis=1))
