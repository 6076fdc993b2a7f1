"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 120
LEARNING_RATE = 0.25

# L2 regularization strengths. Transitions are heavily regularized so that long runs of one label
# in the training data do not lead the model to override strong evidence for an individual block.
WEIGHT_PENALTY = 0.5
TRANSITION_PENALTY = 50.0

Chain = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as `features @ weights` summed over its 1s, plus `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, chains: Sequence[Chain]) -> LinearChainCRF:
        """Maximize the L2-regularized log-likelihood of (features, labels) chains with Adam."""
        features = np.concatenate([chain[0] for chain in chains]).astype(np.float32)
        labels = np.concatenate([chain[1] for chain in chains]).astype(np.intp)
        lengths = np.array([len(chain[1]) for chain in chains])
        successor_indices = np.setdiff1d(np.arange(1, len(labels)), np.cumsum(lengths))
        observed_transitions = np.bincount(
            2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
        )
        penalties = np.repeat(
            [WEIGHT_PENALTY, TRANSITION_PENALTY], [features.shape[1], 4]
        )

        params, first_moment, second_moment = np.zeros((3, len(penalties)))
        for step in range(1, TRAINING_STEPS + 1):
            scores = features @ params[:-4].astype(np.float32)
            marginals, expected_transitions = expected_counts(
                scores, lengths, params[-4:].reshape(2, 2)
            )
            weight_gradient = (labels - marginals).astype(np.float32) @ features
            gradient = (
                np.append(
                    weight_gradient, observed_transitions - expected_transitions.ravel()
                )
                - penalties * params
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
            params = params + LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def expected_counts(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected transition counts.

    Runs the forward-backward algorithm in one batch over all chains, concatenated in `scores`.
    """
    mask = np.arange(lengths.max()) < lengths[:, None]
    emissions = np.ones((*mask.shape, 2))
    emissions[mask, 1] = np.exp(scores.astype(np.float64))
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0))
    exp_transitions = np.exp(transitions)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(emissions)):
        forward[t] *= exp_transitions.T @ (forward[t - 1] / forward[t - 1].sum(axis=0))
    transition_counts = np.zeros((2, 2))
    for t in range(len(emissions) - 1, 0, -1):
        weighted_backward = emissions[t] * backward[t]
        message = exp_transitions @ weighted_backward
        normalizer = (forward[t - 1] * message).sum(axis=0)
        transition_counts += exp_transitions * (
            (forward[t - 1] * mask[:, t] / normalizer) @ weighted_backward.T
        )
        backward[t - 1] = np.where(mask[:, t], message / message.sum(axis=0), 1)
    joint = forward * backward
    return (joint[:, 1] / joint.sum(axis=1)).T[mask], transition_counts
