"""FTRL-Proximal logistic regression (McMahan et al., 2013) over hashed word n-gram and skip-gram features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

BIAS = np.uint32(0)
_WORD = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word n-grams and skip-grams into a feature space of size `2**bits`.

    Each pattern lists word offsets: (0, 1) is a bigram and (0, 2) skips one word. Words longer than
    `stem_length` characters also produce a prefix feature, so that inflected forms share a weight.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_length: int = 5
    bits: int = 24

    def features(self, text: str) -> np.ndarray:
        """Return the sorted, deduplicated feature indices for a text, starting with `BIAS`."""
        words = _WORD.findall(text.lower())
        word_hashes = _hash_words(words)
        hashes = [
            _hash_words(
                [
                    word[: self.stem_length]
                    for word in words
                    if len(word) > self.stem_length
                ]
            )
        ]
        for pattern_id, pattern in enumerate(self.patterns):
            ngrams = np.full(max(len(words) - pattern[-1], 0), pattern_id, np.uint64)
            for offset in pattern:
                ngrams = (
                    ngrams + word_hashes[offset : offset + len(ngrams)]
                ) * _HASH_MULTIPLIER
            hashes.append(ngrams)
        indices = np.sort(
            np.append(
                (np.concatenate(hashes) >> np.uint64(64 - self.bits)).astype(np.uint32),
                BIAS,
            )
        )
        return indices[np.concatenate([[True], indices[1:] != indices[:-1]])]


def sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * float(np.tanh(margin / 2))


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-Proximal learner with per-feature learning rate `alpha / (beta + sqrt(n))`, where n sums squared gradients.

    A weight is exactly zero until its accumulator z exceeds `l1` in magnitude, which keeps the model sparse.
    """

    alpha: float = 2.0
    beta: float = 2.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 6

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(
        self, examples: Sequence[tuple[np.ndarray, int]], bits: int, prior: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on (features, label) pairs for `epochs` passes and return the indices and values of non-zero weights.

        The log-odds of an example are `prior` plus the sum of its feature weights.
        """
        state = np.zeros((1 << bits, 2), np.float32)
        for _ in range(self.epochs):
            for indices, label in examples:
                z, sqrt_n = state[indices].T
                weights = self._weights(z, sqrt_n)
                gradient = sigmoid(prior + weights.sum()) - label
                new_sqrt_n = np.hypot(sqrt_n, gradient)
                state[indices] = np.stack(
                    [
                        z + gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights,
                        new_sqrt_n,
                    ],
                    axis=1,
                )
        indices = np.flatnonzero(np.abs(state[:, 0]) > self.l1)
        return indices, self._weights(*state[indices].T)
