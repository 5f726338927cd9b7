"""An interpolated Kneser-Ney character language model backed by sorted hash arrays.

Each n-gram packs four 16-bit characters into a uint64, with the last character in the high bits.
Lower-order suffixes are obtained by right shifts, and the context by masking the low bits.
"""

from typing import NamedTuple

import numpy as np

from fraudloom.llm.batches import splitmix64_hash

ORDER = 4
CHARACTER_BITS = 16

_DISCOUNT_RANGE = (0.1, 0.9)


class HashArray(NamedTuple):
    """A read-only map from integer keys to weights, using binary search over sorted hashes."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "HashArray":
        hashes = splitmix64_hash(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], weights[sort_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = splitmix64_hash(keys)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.weights[indices], default)


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << CHARACTER_BITS * (order - 1)) - 1)


def estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Estimate an order's absolute discount from the number of n-grams seen once and twice."""
    return np.clip(
        (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), *_DISCOUNT_RANGE
    )


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights (`left_over`), keyed by order."""

    discounted: dict[int, HashArray]
    left_over: dict[int, HashArray]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit on distinct highest-order n-grams; lower orders use continuation counts."""
        model = cls({}, {})
        for order in range(ORDER, 0, -1):
            discount = estimate_discount(np.sum(counts == 1), np.sum(counts == 2))
            contexts, inverse, n_followers = np.unique(
                _contexts(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(inverse, counts)
            model.discounted[order] = HashArray.of(
                ngrams, (counts - discount) / totals[inverse]
            )
            model.left_over[order] = HashArray.of(
                contexts, discount * n_followers / totals
            )
            ngrams, counts = np.unique(ngrams >> CHARACTER_BITS, return_counts=True)
        return model

    @classmethod
    def of_contexts(
        cls, weights_by_order: dict[int, tuple[np.ndarray, ...]]
    ) -> "CharacterModel":
        """Build a partial model from the full model's weights for a subset of contexts.

        The input must include every n-gram of each selected context.
        """
        model = cls({}, {})
        for order, (ngrams, discounted, backoff_weights) in weights_by_order.items():
            contexts, first_indices = np.unique(
                _contexts(ngrams, order), return_index=True
            )
            model.discounted[order] = HashArray.of(ngrams, discounted)
            model.left_over[order] = HashArray.of(
                contexts, backoff_weights[first_indices]
            )
        return model

    def has_contexts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context is in the model, with one row per order."""
        masks = []
        for order in range(1, ORDER + 1):
            suffixes = ngrams >> CHARACTER_BITS * (ORDER - order)
            masks.append(
                self.left_over[order].get(_contexts(suffixes, order), -1.0) >= 0
            )
        return np.array(masks)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-CHARACTER_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams >> CHARACTER_BITS * (ORDER - order)
            probability *= self.left_over[order].get(_contexts(suffixes, order), 1.0)
            probability += self.discounted[order].get(suffixes, 0.0)
        return -np.log2(probability)
