"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_BATCH_SIZE = 100
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-3


class ChainCrf(NamedTuple):
    """A CRF over integer feature ids: ``features[f, i]`` is the row of ``weights`` for feature f of token i."""

    weights: np.ndarray  # indexed by [feature, tag]
    transitions: np.ndarray  # indexed by [tag, next tag]

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features
        ).astype(float)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the sequences starting at ``offsets``, assuming ``OUTSIDE`` before and after each."""
        emissions = self.emissions(features)
        tags = np.full(len(emissions), OUTSIDE)
        for start, end in self._open_stretches(emissions, offsets):
            tags[start:end] = self.viterbi(emissions[start:end])
        return tags

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        best_scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + emission
        tags = [(best_scores + self.transitions[:, OUTSIDE]).argmax()]
        for prev_tags in reversed(backpointers):
            tags.append(prev_tags[tags[-1]])
        return tags[::-1]

    def _open_stretches(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the token ranges that need Viterbi decoding. All other tokens, the vast majority, are provably ``OUTSIDE``.

        A run of span tags is on the best path only if it scores at least as high as tagging those tokens ``OUTSIDE``.
        Prefix sums of each token's maximum gain give an upper bound on the gain of any run containing a given token.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        begin_scores, inside_scores = (
            emissions[:, tag] + relative_transitions[:, tag].max()
            for tag in (BEGIN, INSIDE)
        )
        prefix_sums = np.cumulative_sum(
            np.maximum(begin_scores, inside_scores) - emissions[:, OUTSIDE],
            include_initial=True,
        )
        max_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        candidates = np.flatnonzero(
            max_gain + relative_transitions[BEGIN:, OUTSIDE].max() > -1e-6
        )
        is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        return zip(candidates[is_start], candidates[np.roll(is_start, -1)] + 1)


def tags_to_spans(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    span_tokens = np.flatnonzero(tags != OUTSIDE)
    is_start = (
        (tags[span_tokens] == BEGIN)
        | (np.diff(span_tokens, prepend=-2) > 1)
        | np.isin(span_tokens, offsets)
    )
    return span_tokens[is_start], span_tokens[np.roll(is_start, -1)]


def train(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    epochs: int = 6,
) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood of the tags with mini-batch AdaGrad."""
    used_features, dense_ids = np.unique(features, return_inverse=True)
    model = ChainCrf(np.zeros((len(used_features), 3)), np.zeros((3, 3)))
    model.transitions[OUTSIDE, INSIDE] = -20
    grad_sq_sums = [np.full_like(param, 1.0) for param in model]
    sequences = np.flatnonzero(np.diff(offsets))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(sequences), len(sequences) // _BATCH_SIZE + 1
        ):
            lengths = offsets[batch + 1] - offsets[batch]
            steps = np.arange(lengths.max())[:, None]
            token_indices = offsets[batch] + np.minimum(steps, lengths - 1)
            gradients = _compute_gradients(
                model, dense_ids[:, token_indices], tags[token_indices], steps < lengths
            )
            for param, gradient, grad_sq_sum in zip(model, gradients, grad_sq_sums):
                gradient -= _WEIGHT_DECAY * param
                grad_sq_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    weights = np.zeros((n_features, 3), np.float32)
    weights[used_features] = model.weights
    return ChainCrf(weights, model.transitions)


def _compute_gradients(
    model: ChainCrf, features: np.ndarray, tags: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    """Compute observed minus expected counts with the forward-backward algorithm. Axes are (step, sequence).

    Steps where ``mask`` is false are padding and are constrained to ``OUTSIDE``.
    """
    outside_one_hot, observed = (
        np.eye(3)[OUTSIDE],
        np.eye(3)[np.where(mask, tags, OUTSIDE)],
    )
    emissions = model.emissions(features)
    potentials = np.where(
        mask[..., None],
        np.exp(emissions - emissions.max(axis=-1, keepdims=True)),
        outside_one_hot,
    )
    boundary = np.broadcast_to(outside_one_hot, (1, *potentials.shape[1:]))
    potentials, observed = (
        np.concatenate([boundary, steps, boundary]) for steps in (potentials, observed)
    )
    exp_transitions = np.exp(model.transitions)

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((*potentials.shape[:2], 1))
    for step in range(1, len(potentials)):
        forward[step] *= forward[step - 1] @ exp_transitions
        scales[step] = forward[step].sum(axis=-1, keepdims=True)
        forward[step] /= scales[step]
    for step in range(len(potentials) - 1, 0, -1):
        backward[step - 1] = (
            potentials[step] * backward[step] / scales[step]
        ) @ exp_transitions.T

    def count_transitions(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return source[:-1].reshape(-1, 3).T @ target[1:].reshape(-1, 3)

    residuals = (observed - forward * backward)[1:-1][mask]
    feature_ids = features[:, mask].ravel()
    weight_grads = [
        np.bincount(feature_ids, np.tile(residual, len(features)), len(model.weights))
        for residual in residuals.T
    ]
    expected_transitions = exp_transitions * count_transitions(
        forward, potentials * backward / scales
    )
    return [
        np.column_stack(weight_grads),
        count_transitions(observed, observed) - expected_transitions,
    ]
