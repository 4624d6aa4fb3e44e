"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) with bounded segment length.

A sequence is split into labelled segments. Label 0 is for single tokens outside any entity. A
segmentation's score is the sum of each entity's segment-level feature weights for its label, plus
a transition weight for each pair of consecutive labels.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple, Self

import numpy as np

OUTSIDE = 0

_IMPOSSIBLE_SCORE = -1e9
_UNKNOWN = 0
_CANDIDATE_BATCH_SIZE = 10_000
_LEARNING_RATE = 0.5


class Candidate(NamedTuple):
    """A candidate segment. All candidates must have the same number of features."""

    start: int
    end: int
    features: Sequence[str]


class Segment(NamedTuple):
    start: int
    end: int
    label: int


class Example(NamedTuple):
    n_tokens: int
    candidates: Sequence[Candidate]
    entities: Sequence[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with ``weights[feature, label]`` and ``transitions[prev_label, label]``."""

    max_length: int
    feature_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        n_labels: int,
        max_length: int,
        epochs: int = 2,
    ) -> Self:
        """Maximise the conditional likelihood of the examples' segmentations using AdaGrad."""
        feature_counts = Counter(
            name
            for example in examples
            for candidate in example.candidates
            for name in candidate.features
        )
        # Map singleton features to the unknown id, so unseen features also get a trained weight.
        names = sorted(name for name, count in feature_counts.items() if count > 1)
        feature_ids = {name: index for index, name in enumerate(names, _UNKNOWN + 1)}
        weights = np.zeros((len(names) + 1, n_labels))
        transitions = np.zeros((n_labels, n_labels))
        model = cls(max_length, feature_ids, weights, transitions)
        weight_sq_grads = np.ones_like(weights)
        transition_sq_grads = np.ones_like(transitions)
        encoded = [model._encode(example.candidates) for example in examples]
        for _ in range(epochs):
            for example, (indices, features) in zip(examples, encoded):
                segment_grad, transition_grad = model._gradients(
                    example, indices, features
                )
                active_ids, inverse = np.unique(features, return_inverse=True)
                weight_grad = np.zeros((len(active_ids), n_labels))
                np.add.at(weight_grad, inverse, segment_grad[:, None, :])
                weight_sq_grads[active_ids] += weight_grad**2
                transition_sq_grads += transition_grad**2
                model.weights[active_ids] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[active_ids])
                )
                model.transitions[:] -= (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
                )
        return model

    def entities(self, n_tokens: int, candidates: Iterable[Candidate]) -> list[Segment]:
        """Return the entities of the best segmentation, decoding boundaries and labels jointly."""
        encoded = map(self._encode, batched(candidates, _CANDIDATE_BATCH_SIZE))
        segments = viterbi_decode(self._scores(n_tokens, encoded), self.transitions)
        return [segment for segment in segments if segment.label != OUTSIDE]

    def _encode(self, candidates: Sequence[Candidate]) -> tuple[tuple, np.ndarray]:
        starts, ends, features = zip(*candidates)
        ids = [
            [self.feature_ids.get(name, _UNKNOWN) for name in names]
            for names in features
        ]
        return (np.array(ends) - 1, np.subtract(ends, starts) - 1), np.array(ids)

    def _scores(
        self, n_tokens: int, encoded: Iterable[tuple[tuple, np.ndarray]]
    ) -> np.ndarray:
        shape = (n_tokens, self.max_length, len(self.transitions))
        scores = np.full(shape, _IMPOSSIBLE_SCORE, np.float32)
        for indices, features in encoded:
            scores[indices] = self.weights[features].sum(axis=1)
        scores[:, 0, OUTSIDE], scores[:, 1:, OUTSIDE] = 0, _IMPOSSIBLE_SCORE
        return scores

    def _gradients(
        self, example: Example, indices: tuple, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient (expected minus observed count) per candidate and transition."""
        scores = self._scores(example.n_tokens, [(indices, features)])
        segment_grad, transition_grad = compute_marginals(scores, self.transitions)
        entity_tokens = {
            token for start, end, _ in example.entities for token in range(start, end)
        }
        outside_tokens = set(range(example.n_tokens)) - entity_tokens
        gold_segments = sorted(
            [*example.entities, *(Segment(i, i + 1, OUTSIDE) for i in outside_tokens)]
        )
        for previous, (start, end, label) in pairwise(
            [Segment(0, 0, OUTSIDE), *gold_segments]
        ):
            segment_grad[end - 1, end - start - 1, label] -= 1
            transition_grad[previous.label, label] -= 1
        segment_grad[:, :, OUTSIDE] = 0
        return segment_grad[indices], transition_grad


def _forward(
    scores: np.ndarray, transitions: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward scores for ending and entering each label at each position."""
    n_tokens, max_length, n_labels = scores.shape
    end_scores, entry_scores = np.full((2, n_tokens + 1, n_labels), _IMPOSSIBLE_SCORE)
    end_scores[0, OUTSIDE] = 0
    for end in range(1, n_tokens + 1):
        entry_scores[end - 1] = reducer.reduce(
            end_scores[end - 1, :, None] + transitions
        )
        end_scores[end] = reducer.reduce(
            entry_scores[:end][::-1][:max_length] + scores[end - 1, :end]
        )
    return end_scores, entry_scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> list[Segment]:
    """Decode the best segmentation from ``scores[last token, length - 1, label]`` in linear time."""
    end_scores, entry_scores = _forward(scores, transitions, np.maximum)
    end = len(scores)
    label = int(end_scores[-1].argmax())
    segments = []
    while end:
        length_scores = (
            entry_scores[:end, label][::-1][: scores.shape[1]]
            + scores[end - 1, :end, label]
        )
        start = end - 1 - int(length_scores.argmax())
        segments.append(Segment(start, end, label))
        end = start
        label = int((end_scores[start] + transitions[:, label]).argmax())
    return segments[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each labelled segment's marginal probability and each transition's expected count."""
    end_scores, entry_scores = _forward(scores, transitions, np.logaddexp)
    segment_probs = np.zeros(scores.shape)
    transition_counts = np.zeros_like(transitions)
    start_probs = np.zeros_like(entry_scores)
    end_probs = np.exp(end_scores[-1] - np.logaddexp.reduce(end_scores[-1]))
    for end in range(len(scores), 0, -1):
        max_length = min(end, scores.shape[1])
        length_probs = np.exp(
            entry_scores[:end][::-1][:max_length]
            + scores[end - 1, :max_length]
            - end_scores[end]
        )
        segment_probs[end - 1, :max_length] = end_probs * length_probs
        start_probs[end - max_length : end] += segment_probs[end - 1, :max_length][::-1]
        prev_label_probs = np.exp(
            end_scores[end - 1, :, None] + transitions - entry_scores[end - 1]
        )
        transition_probs = start_probs[end - 1] * prev_label_probs
        transition_counts += transition_probs
        end_probs = transition_probs.sum(axis=1)
    return segment_probs, transition_counts
