"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash" (IEEE TKDE 2022), and Moulton and Jiang, "Maximally consistent sampling" (ICDM 2018).
For texts with no repeated shingles, the similarity equals the standard Jaccard index.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from adfunnel.llm.arrays import (
    GOLDEN_RATIO_64,
    RangeHasher,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)
from adfunnel.llm.words import NON_WHITESPACE_TABLE, Words

SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """The sorted distinct shingle hashes and their occurrence counts for each text in a batch."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build n-grams of ``shingle_size`` lowercased words. A shorter or empty text produces a single shingle."""
        words = Words.of(texts, NON_WHITESPACE_TABLE)
        widths = np.minimum(words.counts, shingle_size)
        shingle_counts = words.counts - widths + 1
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        hashes = RangeHasher(words.hashes())(
            starts, starts + np.repeat(widths, shingle_counts)
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_boundary = np.ones(len(hashes) + 1, bool)
        is_run_boundary[1:-1] = hashes[1:] != hashes[:-1]
        is_run_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_run_boundary)
        return cls(
            hashes[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
        )

    def _by_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.hashes[start:end], self.counts[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest per text. Texts with the same shingles and counts have the same digest."""
        return pa.array(
            [xxhash.xxh3_128_digest(b"".join(arrays)) for arrays in self._by_text()]
        )

    def bags(self) -> list["Bag"]:
        return [
            Bag(hashes, counts_to_weights(counts)) for hashes, counts in self._by_text()
        ]

    def shares(self) -> pa.ListArray:
        """Return, per text, each ``shingle`` hash with its ``share`` of the text's total weight."""
        weights = counts_to_weights(self.counts)
        text_idx = offsets_to_row_indices(self.bounds)
        normalized_weights = weights / np.bincount(text_idx, weights)[text_idx]
        return to_list_array(
            to_struct_array(
                shingle=self.hashes.view(np.int64), share=normalized_weights
            ),
            self.bounds,
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return 16-bit registers per text. Two texts match in a register with probability equal to their similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random
        register, which keeps the earliest one. Sampling stops for a shingle once its arrival time exceeds that of
        every register for its text, which for a long text happens after the first arrival.
        """
        num_texts = len(self.bounds) - 1
        min_arrivals = np.full(num_texts * num_registers, np.inf)
        register_values = np.zeros(num_texts * num_registers, np.uint64)
        seeds = self.hashes
        rates = counts_to_weights(self.counts)
        text_idx = offsets_to_row_indices(self.bounds)
        last_arrivals = np.zeros(len(seeds))
        num_samples = 0
        while len(seeds):
            counters = np.arange(
                num_samples + 1, num_samples + 2 + num_samples // 2, dtype=np.uint64
            )
            random_bits = mix64(seeds + GOLDEN_RATIO_64 * counters[:, None])
            arrivals = (
                last_arrivals
                - np.cumsum(np.log(((random_bits >> 24) + 0.5) / (1 << 40)), axis=0)
                / rates
            )
            register_idx = text_idx * num_registers + (
                (random_bits & 0xFFFFFF) * num_registers >> 24
            ).view(np.int64)
            np.minimum.at(min_arrivals, register_idx.ravel(), arrivals.ravel())
            is_earliest = min_arrivals[register_idx] == arrivals
            register_values[register_idx[is_earliest]] = random_bits[is_earliest]
            active_idx = np.flatnonzero(
                arrivals[-1]
                < min_arrivals.reshape(num_texts, num_registers).max(axis=1)[text_idx]
            )
            seeds = seeds[active_idx]
            rates = rates[active_idx]
            text_idx = text_idx[active_idx]
            last_arrivals = arrivals[-1][active_idx]
            num_samples += len(counters)
        return mix64(register_values).astype("<u2").reshape(num_texts, num_registers)


@dataclass(frozen=True)
class Bag:
    """The sorted hashes of one text's distinct shingles, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def similarity(self, other: "Bag") -> float:
        """Return the probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i).

        With weights x and y sorted by x / y, the max is the y term up to i and the x term after, so prefix sums suffice.
        """
        indices, is_shared = _search_sorted(self.hashes, other.hashes)
        x = self.weights[is_shared]
        y = other.weights[indices[is_shared]]
        order = (x / y).argsort()
        x, y = x[order], y[order]
        x_suffix_sums = self.weights.sum() - x.cumsum()
        y_prefix_sums = other.weights.sum() - y.sum() + y.cumsum()
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        """Return each given shingle's fraction of this bag's total weight, or 0 if it is absent."""
        indices, is_found = _search_sorted(hashes, self.hashes)
        return self.weights[indices] * is_found / self.weights.sum()


def compute_similarity_upper_bounds(
    left: Sequence[Bag], right: Sequence[Bag]
) -> np.ndarray:
    """Compute an upper bound on the similarity of every left/right pair of bags, using matrix products.

    If shared shingles make up fractions X and Y of two bags' weights, the bound is 1 / (1 / X + 1 / Y - 1). It is
    exact for texts with no repeated shingles.
    """
    left_hashes, right_hashes = (
        np.sort(np.concatenate([bag.hashes for bag in bags])) for bags in (left, right)
    )
    left_hashes = left_hashes[np.append(True, left_hashes[1:] != left_hashes[:-1])]
    shared_hashes = left_hashes[_search_sorted(left_hashes, right_hashes)[1]]
    x, y = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared_hashes), SHINGLE_BATCH_SIZE):
        hashes = shared_hashes[start : start + SHINGLE_BATCH_SIZE]
        left_shares, right_shares = (
            np.array([bag.shares(hashes) for bag in bags]) for bags in (left, right)
        )
        x += left_shares @ np.sign(right_shares).T
        y += np.sign(left_shares) @ right_shares.T
    return np.divide(x * y, x + y - x * y, out=np.zeros_like(x), where=x > 0)


def _search_sorted(
    queries: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_values`` and return each query's index and whether it was found."""
    indices = np.minimum(sorted_values.searchsorted(queries), len(sorted_values) - 1)
    return indices, sorted_values[indices] == queries


def counts_to_weights(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term-frequency scaling so that one repeated phrase does not dominate a text."""
    return 1 + np.log(counts)
