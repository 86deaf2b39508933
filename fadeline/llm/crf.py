"""Linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Sequences are concatenated into flat arrays. ``features`` has one array per feature template,
holding each token's weight index. Every sequence is implicitly padded with an outside token at
both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from fadeline.llm.arrays import lengths_to_offsets

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 18

_NUM_TAGS = 3
_ROUNDING = 1e-3


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights[tag, feature]`` and ``transitions[tag, next_tag]``.

    The outside tag has no feature weights.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        epochs: int = 40,
        l2_penalty: float = 0.3,
    ) -> "ChainModel":
        """Maximise the L2-regularised conditional log-likelihood with ``epochs`` of AdaGrad."""
        feature_ids, dense_ids = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((_NUM_TAGS, len(feature_ids))), np.zeros((_NUM_TAGS, _NUM_TAGS))
        )
        params = model.weights, model.transitions
        sq_grad_sums = [np.ones_like(param) for param in params]
        for _ in range(epochs):
            grads = model.gradient(
                dense_ids.reshape(features.shape), tags, lengths[lengths > 0]
            )
            for param, grad, sq_grad_sum in zip(params, grads, sq_grad_sums):
                grad -= l2_penalty * param
                sq_grad_sum += grad.clip(-10, 10) ** 2
                param += 0.5 * grad.clip(-10, 10) / np.sqrt(sq_grad_sum)
        weights = np.zeros((_NUM_TAGS, 2**FEATURE_BITS), np.float32)
        weights[:, feature_ids] = model.weights
        return cls(weights, model.transitions)

    def scores(self, features: Iterable[np.ndarray], num_tokens: int) -> np.ndarray:
        """Return the emission scores, indexed as ``scores[tag, token]``."""
        scores = np.zeros((_NUM_TAGS, num_tokens), self.weights.dtype)
        for template in features:
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(template)
        return scores

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags, using Viterbi with exact pruning.

        Any span on the best path scores at least as high as tagging the same tokens outside.
        Prefix sums of an upper bound on each token's gain identify where that is possible. All
        other tokens are tagged outside, which splits the chain without changing the result, and
        Viterbi runs only on the remaining segments.
        """
        rel_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        gains = (scores[BEGIN:] + rel_transitions.max(axis=0)[BEGIN:, None]).max(
            axis=0
        ) - scores[OUTSIDE]
        prefix_sums = np.concatenate([[0], np.cumsum(gains)])
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        max_span_gain = suffix_max - np.minimum.accumulate(prefix_sums[:-1])
        is_candidate = (
            max_span_gain + rel_transitions[BEGIN:, OUTSIDE].max() > -_ROUNDING
        )
        candidates = np.flatnonzero(is_candidate)
        is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, lengths_to_offsets(lengths)
        )
        segment_lengths = np.diff(np.flatnonzero(is_start), append=len(candidates))
        tags = np.full(len(is_candidate), OUTSIDE, np.int8)
        tags[candidates] = self.viterbi(scores[:, candidates], segment_lengths)
        return tags

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the best tag path for each non-empty sequence, vectorised across sequences."""
        trellis = scores.T.astype(np.float64)
        first_idx, last_idx, step_indices = _token_positions(lengths)
        trellis[first_idx] += self.transitions[OUTSIDE]
        for idx in step_indices:
            trellis[idx] += (trellis[idx - 1, :, None] + self.transitions).max(axis=1)
        tags = np.zeros(len(trellis), np.int8)
        tags[last_idx] = (trellis[last_idx] + self.transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for idx in reversed(step_indices):
            tags[idx - 1] = (trellis[idx - 1] + self.transitions.T[tags[idx]]).argmax(
                axis=1
            )
        return tags

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        scores = self.scores(features, len(tags))
        emissions = np.exp(scores - scores.max(axis=0)).T.copy()
        exp_transitions = np.exp(self.transitions)
        first_idx, last_idx, step_indices = _token_positions(lengths)
        one_hot_tags = np.eye(_NUM_TAGS)[tags]
        one_hot_outside = np.eye(_NUM_TAGS)[OUTSIDE]

        prev_alpha = np.tile(one_hot_outside, (len(tags), 1))
        for idx in step_indices:
            prev_alpha[idx] = _normalise_rows(
                prev_alpha[idx - 1] @ exp_transitions * emissions[idx - 1]
            )
        beta = emissions.copy()
        beta[last_idx] *= exp_transitions[:, OUTSIDE]
        for idx in reversed(step_indices):
            beta[idx - 1] *= _normalise_rows(beta[idx] @ exp_transitions.T)
        alpha = prev_alpha @ exp_transitions
        beta /= (alpha * beta) @ np.ones((_NUM_TAGS, 1))
        residuals = one_hot_tags - alpha * beta

        weight_grad = np.zeros_like(self.weights)
        for template in features:
            for tag in (BEGIN, INSIDE):
                weight_grad[tag] += np.bincount(
                    template, residuals[:, tag], weight_grad.shape[1]
                )
        prev_one_hot = np.roll(one_hot_tags, 1, axis=0)
        prev_one_hot[first_idx] = one_hot_outside
        transition_grad = (
            prev_one_hot.T @ one_hot_tags - prev_alpha.T @ beta * exp_transitions
        )
        transition_grad[:, OUTSIDE] += residuals[last_idx].sum(axis=0)
        return weight_grad, transition_grad


def _token_positions(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the indices of first tokens, of last tokens, and of each time step after the first."""
    offsets = lengths_to_offsets(lengths)
    step_indices = []
    idx = offsets[:-1] + 1
    ends = offsets[1:]
    while (active := idx < ends).any():
        step_indices.append(idx[active])
        idx, ends = idx[active] + 1, ends[active]
    return offsets[:-1], offsets[1:] - 1, step_indices


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((_NUM_TAGS, 1)))
