"""Shingle sets, bottom-k sketches and pairwise similarity within a group of bounded size.

Each set is a sorted array of 64-bit shingle hashes, so its sketch is its first k values.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fraudloom.llm.batches import Words, splitmix64_hash, values

_POSTING_LIST_BATCH_SIZE = 2048


def _pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using an inverted index."""
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    equals_prev = np.append(False, hashes[order[1:]] == hashes[order[:-1]])
    is_shared = equals_prev | np.roll(equals_prev, -1)
    set_ids = set_ids[is_shared]
    term_ids = np.cumsum(~equals_prev[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for first_term in range(0, term_ids.max(initial=-1) + 1, _POSTING_LIST_BATCH_SIZE):
        start, stop = np.searchsorted(
            term_ids, [first_term, first_term + _POSTING_LIST_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), term_ids[stop - 1] - first_term + 1), np.float32
        )
        incidence[set_ids[start:stop], term_ids[start:stop] - first_term] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def connected_groups(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingle sets reach a Jaccard `threshold`.

    Sketches are only used to prune pairs. The false negative rate is at most three times
    `miss_probability` at the threshold, far lower for more similar pairs, and zero for small sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(f"cannot compare texts with {self}")
        if self.most_unshared[self.sketch_size] >= self.sketch_size:
            raise ValueError(f"a threshold of {self.threshold} needs a larger sketch")

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def most_unshared(self) -> np.ndarray:
        """Maximum symmetric difference allowed in a sample of a pair's union, by sample size."""

        def binomial_bound(size: int) -> int:
            tail_prob, t = 0.0, self.threshold
            for n_diff in range(size, 0, -1):
                tail_prob += (
                    math.comb(size, n_diff) * (1 - t) ** n_diff * t ** (size - n_diff)
                )
                if tail_prob > self.miss_probability:
                    return n_diff
            return 0

        return np.array(
            [binomial_bound(size) for size in range(2 * self.sketch_size + 1)]
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text after ASCII lowercasing.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_bytes = values(words.distinct.cast(pa.binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.codes
        ]
        remaining = np.repeat(words.per_text, words.per_text) - words.positions()
        shingles = hashes
        for offset in range(1, self.shingle_words):
            shingles = splitmix64_hash(shingles) + np.roll(hashes, -offset) * (
                remaining > offset
            )
        shingles = splitmix64_hash(shingles).view(np.int64)
        starts = np.cumsum(words.per_text) - words.per_text
        counts = np.maximum(words.per_text - self.shingle_words + 1, words.per_text > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
        )
        return [
            np.concatenate([s[:1], s[1:][s[1:] != s[:-1]]]) for s in sorted_shingles
        ]

    def links(self, sets: list[np.ndarray], pair_mask: np.ndarray) -> np.ndarray:
        """Return which pairs of different, non-empty sets in `pair_mask` reach the threshold."""
        candidates = pair_mask & self._plausible([s[: self.sketch_size] for s in sets])
        set_ids = np.flatnonzero(candidates.any(axis=0))
        if len(set_ids):
            sizes = np.array([len(sets[i]) for i in set_ids])
            intersection = _pairwise_overlaps([sets[i] for i in set_ids])
            union = sizes[:, None] + sizes - intersection
            numerator, denominator = self.exact_threshold.as_integer_ratio()
            candidates[np.ix_(set_ids, set_ids)] &= (
                intersection * denominator >= union * numerator
            )
        return candidates

    def _plausible(self, sketches: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate pairs that are not pruned by their union sketch.

        Up to the smaller of their maximum hashes, two sketches cover every value in the sets'
        union. This is a uniform sample, and its overlap fraction estimates the Jaccard similarity.
        """
        max_hash = np.iinfo(np.int64).max
        cutoffs = np.array(
            [s[-1] if len(s) == self.sketch_size else max_hash for s in sketches]
        )
        prefix_sizes = np.array(
            [np.searchsorted(s, cutoffs, side="right") for s in sketches]
        )
        overlaps = _pairwise_overlaps(sketches)
        sample_sizes = prefix_sizes + prefix_sizes.T - overlaps
        return (overlaps > 0) & (
            sample_sizes - overlaps <= self.most_unshared[sample_sizes]
        )
