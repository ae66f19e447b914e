"""Backoff n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. It has an arc for every word observed after it, and a failure (backoff) arc
to the history without its oldest word. Each task builds only the states and arcs reachable from its block of documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from wardlight.llm.words import counts_to_offsets

# End-of-document token. As a history, it represents the start of the next document.
END = 0

_ROOT = 0
_START = _ROOT + 1 + END
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for estimating probabilities from n-gram counts.

    Unigrams use additive smoothing with ``pseudo_count``, with one extra class for all out-of-vocabulary words. Given a
    history ``h``, ``P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a)``, a Dirichlet prior (MacKay and Peto, 1995).
    The prior strength ``a = floor + scale * c(h) ** power`` grows like the number of distinct words that follow ``h``.
    """

    pseudo_count: float = 0.1
    floor: float = 20.0
    scale: float = 8.0
    power: float = 0.7

    def strength(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order distribution, in pseudo-observations."""
        return self.floor + self.scale * history_counts**self.power


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams of one order: each one's last token, and the indices of its (n - 1)-gram prefix and suffix."""

    label: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


def build_ngrams(
    tokens: np.ndarray, order: int
) -> tuple[list[NGrams], list[np.ndarray]]:
    """Build the distinct n-grams of each length up to ``order`` from ``END``-terminated documents.

    Token IDs must be contiguous and start at zero. Also returns the ID of the n-gram ending at each token, or -1 where
    the n-gram would extend past the start of the document.
    """
    size = int(tokens.max()) + 1
    levels = [
        NGrams(np.arange(size), np.zeros(size, np.int64), np.zeros(size, np.int64))
    ]
    ngram_ids = [tokens]
    is_doc_start = np.roll(tokens, 1) == END
    for length in range(2, order + 1):
        history_ids = np.roll(ngram_ids[-1], 1)
        valid_idx = np.flatnonzero((history_ids >= 0) & ~(is_doc_start & (length > 2)))
        codes, unique_keys = pd.factorize(
            history_ids[valid_idx] * size + tokens[valid_idx]
        )
        suffix = np.empty(len(unique_keys), np.int64)
        suffix[codes] = ngram_ids[-1][valid_idx]
        levels.append(NGrams(unique_keys % size, unique_keys // size, suffix))
        ngram_ids.append(np.full(len(tokens), -1))
        ngram_ids[-1][valid_idx] = codes
    return levels, ngram_ids


class BackoffAutomaton:
    """Backoff automaton built from the n-grams in ``levels``, their training ``counts`` and the corpus totals."""

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        self._order = len(levels)
        self._labels = len(levels[0].label)
        state_offsets = counts_to_offsets(
            [1, *(len(level.label) for level in levels[:-1])]
        )
        self._failure = np.zeros(state_offsets[-1], np.int64)
        self._failure_weight = np.zeros(state_offsets[-1])

        arcs, weights, targets = [], [], []
        probs = (counts[0] + smoothing.pseudo_count) / (
            tokens + smoothing.pseudo_count * (vocab_size + 1)
        )
        for depth, (level, count) in enumerate(zip(levels, counts)):
            if depth:
                total = counts[depth - 1][level.history]
                strength = smoothing.strength(counts[depth - 1])[level.history]
                probs = (np.minimum(count, total) + strength * probs[level.suffix]) / (
                    total + strength
                )
            backoff_states = state_offsets[depth] + level.suffix
            target = backoff_states
            if depth + 1 < self._order:
                level_states = np.arange(
                    state_offsets[depth + 1], state_offsets[depth + 2]
                )
                strength = smoothing.strength(count)
                self._failure[level_states] = backoff_states
                self._failure_weight[level_states] = np.log10(
                    strength / (count + strength)
                )
                target = np.where(count > 0, level_states, _ROOT)
            if self._order > 1:
                target = np.where(level.label == END, _START, target)
            # The root also has arcs for out-of-vocabulary words, so every backoff chain terminates there.
            has_arc = count > 0 if depth else slice(None)
            arcs.append(
                ((state_offsets[depth] + level.history) * self._labels + level.label)[
                    has_arc
                ]
            )
            weights.append(np.log10(probs[has_arc]))
            targets.append(target[has_arc])
        self._arcs = pd.Index(np.concatenate(arcs))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so overlapping the lanes by that many puts each lane in the final state of the previous one.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        steps = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS].T.copy()
        states = np.full(steps.shape[1], _ROOT)
        weights = np.zeros(steps.shape)
        for labels, weight in zip(steps, weights):
            pending = np.arange(len(labels))
            while len(pending):
                arcs = self._arcs.get_indexer(
                    states[pending] * self._labels + labels[pending]
                )
                matched = pending[arcs >= 0]
                pending = pending[arcs < 0]
                arcs = arcs[arcs >= 0]
                weight[matched] += self._weight[arcs]
                states[matched] = self._target[arcs]
                weight[pending] += self._failure_weight[states[pending]]
                states[pending] = self._failure[states[pending]]
        return weights[overlap:].T.ravel()[: len(tokens)]
