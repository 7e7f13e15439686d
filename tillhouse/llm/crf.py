"""A linear-chain conditional random field (Lafferty et al., 2001) with two labels: keep and drop."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, get_parent_indices


class TrainingSequence(NamedTuple):
    """A training sequence: the features, incoming transition type and keep/drop label of each item."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    kept: Sequence[bool]


@dataclass(frozen=True)
class Crf:
    """A trained CRF. `weights` score the keep label; `transitions[type][previous][label]` scores adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Iterable[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. The initial state is drop, and ties resolve to drop."""
        get_weight = self.weights.get
        drop_score = 0.0
        keep_score = float("-inf")
        backpointers = []
        for item_features, transition_type in zip(
            features, transition_types, strict=True
        ):
            (drop_drop, drop_keep), (keep_drop, keep_keep) = self.transitions[
                transition_type
            ]
            to_drop = (drop_score + drop_drop, keep_score + keep_drop)
            to_keep = (drop_score + drop_keep, keep_score + keep_keep)
            backpointers.append((to_drop[1] > to_drop[0], to_keep[1] > to_keep[0]))
            drop_score = max(to_drop)
            keep_score = max(to_keep) + sum(
                [get_weight(name, 0.0) for name in item_features]
            )
        label, labels = keep_score > drop_score, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit(
    sequences: Sequence[TrainingSequence],
    num_transition_types: int,
    l2_penalty: float = 0.5,
    num_epochs: int = 120,
    min_sequences: int = 3,
) -> Crf:
    """Maximise the L2-regularised log-likelihood with Adam, ignoring features in fewer than `min_sequences` sequences."""
    sequence_counts = Counter(
        name
        for seq in sequences
        for name in {name for item_features in seq.features for name in item_features}
    )
    feature_names = sorted(
        name for name, count in sequence_counts.items() if count >= min_sequences
    )
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
    items = [
        sorted(feature_to_id[name] for name in item_features if name in feature_to_id)
        for seq in sequences
        for item_features in seq.features
    ]
    feature_ids = np.array(
        [feature_id for item in items for feature_id in item], np.int64
    )
    item_indices = get_parent_indices(sizes_to_offsets([len(item) for item in items]))
    offsets = sizes_to_offsets([len(seq.kept) for seq in sequences if seq.kept])
    transition_types = np.array(
        [transition_type for seq in sequences for transition_type in seq.steps],
        np.int64,
    )
    labels = np.array([label for seq in sequences for label in seq.kept], np.int64)
    previous_labels = np.roll(labels, 1)
    previous_labels[offsets[:-1]] = 0
    observed = np.eye(4)[2 * previous_labels + labels]

    params = np.zeros(len(feature_to_id) + 4 * num_transition_types)
    weights = params[: len(feature_to_id)]
    transitions = params[len(feature_to_id) :].reshape(num_transition_types, 2, 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for epoch in range(1, num_epochs + 1):
        scores = transitions[transition_types]
        scores[:, :, 1] += np.bincount(item_indices, weights[feature_ids], len(items))[
            :, None
        ]
        residuals = observed - compute_pair_marginals(scores, offsets).reshape(-1, 4)
        weight_grads = np.bincount(
            feature_ids,
            (residuals[:, 1] + residuals[:, 3])[item_indices],
            len(feature_to_id),
        )
        transition_grads = [
            residuals[transition_types == transition_type].sum(axis=0)
            for transition_type in range(num_transition_types)
        ]
        gradient = (
            np.concatenate([weight_grads, *transition_grads]) - l2_penalty * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.3 * (1 - (epoch - 1) / num_epochs)
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-8)
        )
    return Crf(
        dict(zip(feature_to_id, weights.tolist(), strict=True)), transitions.tolist()
    )


def compute_pair_marginals(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each item's (previous, current) label marginals, using forward-backward vectorised across sequences."""
    lengths = np.diff(offsets)
    indices_by_position = [
        offsets[:-1][lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    log_alpha = np.tile([0.0, -np.inf], (len(scores), 1))
    log_beta = np.zeros((len(scores), 2))
    for indices in indices_by_position:
        path_scores = log_alpha[indices - 1, :, None] + scores[indices - 1]
        log_alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(indices_by_position):
        path_scores = scores[indices] + log_beta[indices, None, :]
        log_beta[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    path_scores = log_alpha[:, :, None] + scores + log_beta[:, None, :]
    exp_scores = np.exp(path_scores - path_scores.max(axis=(1, 2), keepdims=True))
    return exp_scores / exp_scores.sum(axis=(1, 2), keepdims=True)
