"""Hashed character n-grams and a small softmax classifier."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHARS_AT_ONCE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_hashes(text: str, n: int, letters_only: bool) -> Iterator[np.ndarray]:
    """64-bit hashes of all ``n``-grams of a lower-cased text with a blank on either side.

    With ``letters_only``, every other character counts as a blank. Long texts come in several
    arrays that together hold each n-gram once.
    """
    text = f" {text.lower()} "
    for at in range(0, max(1, len(text) - n + 1), CHARS_AT_ONCE):
        codes = np.frombuffer(text[at:at + CHARS_AT_ONCE + n - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        if letters_only:
            codes = np.where(_letters()[codes], codes, 32)
        codes = codes.astype(np.uint64)
        size = max(0, len(codes) - n + 1)
        hashes = np.zeros(size, np.uint64)
        for k in range(n):
            hashes = hashes * np.uint64(1_000_003) + codes[k:k + size]
        yield hashes * MIX


def text_features(text: str | None, n: int, bits: int) -> np.ndarray:
    """Square roots of hashed n-gram counts, scaled to length one."""
    counts = np.zeros(1 << bits)
    for hashes in gram_hashes(text or "", n, letters_only=False):
        counts += np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.sqrt(counts / max(1.0, counts.sum()))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 150, rate: float = 0.3, decay: float = 1e-5) -> np.ndarray:
    """Weights ``(features + 1, classes)`` of a softmax classifier, fitted by Adam over all rows."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros((x.shape[1], classes))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    target = np.eye(classes)[y]
    for step in range(1, steps + 1):
        slope = x.T @ (softmax(x @ weights) - target) / len(x) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights
