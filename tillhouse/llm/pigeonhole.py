"""Hamming search by the generalised pigeonhole principle (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

Split 64 bits into m parts and assign part i a threshold t_i >= -1. If the thresholds sum to d - m + 1, any fingerprint
within Hamming distance d of a query is within distance t_i of it in at least one part. Each query can therefore
allocate its threshold budget to selective parts and skip parts that would return many candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from tillhouse.llm.batches import expand_ranges, slice_by_size

BITS = 64

# Shuffling a probe takes about as long as comparing this many candidates.
PROBE_COST = 100

# Histograms are exact over segments of up to this many bits; segments are assumed to be independent.
SEGMENT_BITS = 16

BitPositions = Sequence[int]


def part_count(n_fingerprints: int, max_bits: int) -> int:
    """Return the cheapest part count. Large corpora favour fewer, wider parts: more probes but fewer false positives."""

    def estimate_cost(n_parts: int) -> float:
        width = math.ceil(BITS / n_parts)
        allocations = (
            len(range(part, max_bits + 1, n_parts)) for part in range(n_parts)
        )
        n_probes = sum(
            math.comb(width, distance)
            for allocation in allocations
            for distance in range(allocation)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_bits, 2) + 1), key=estimate_cost)


def bit_cooccurrence(fingerprints: np.ndarray) -> np.ndarray:
    """For each pair of bit positions, count the fingerprints in which both bits are set."""
    bits = (fingerprints[:, None] >> np.arange(BITS) & 1).astype(np.float64)
    return np.einsum("ni,nj->ij", bits, bits).astype(np.int64)


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[BitPositions]:
    """Partition bit positions by greedily grouping the most correlated bits.

    This concentrates data skew in a few parts, leaving the others selective for any query.
    """
    joint_probs = cooccurrence / n_fingerprints
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-12
    correlation = (
        np.abs(joint_probs - np.outer(bit_probs, bit_probs))
        / np.outer(stddev, stddev)
        * (1 - np.eye(BITS))
    )
    unassigned, parts = list(range(BITS)), []
    for size in (len(range(part, BITS, n_parts)) for part in range(n_parts)):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(part, unassigned)].sum(axis=0).argmax()
                )
            )
        parts.append(part)
    return parts


def iter_histogram_bins(
    fingerprints: np.ndarray, parts: Sequence[BitPositions]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each segment, yield its part index and each fingerprint's bin in the combined histogram."""
    step = SEGMENT_BITS
    segments = [
        (part, bits[start : start + step])
        for part, bits in enumerate(parts)
        for start in range(0, len(bits), step)
    ]
    for segment_index, (part, bits) in enumerate(segments):
        yield part, sum(
            (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
        ) + (segment_index << SEGMENT_BITS)


def count_histogram_bins(parts: Sequence[BitPositions]) -> int:
    return sum(math.ceil(len(bits) / SEGMENT_BITS) for bits in parts) << SEGMENT_BITS


class ProbePlanner:
    """Chooses per-query thresholds from a histogram of all fingerprints and generates the corresponding probes."""

    def __init__(
        self, parts: Sequence[BitPositions], histogram: np.ndarray, max_bits: int
    ) -> None:
        self.parts, self.max_bits = parts, max_bits
        self.masks = [_build_bitmasks(bits, len(bits))[0] for bits in parts]
        self.total = int(histogram[: 1 << SEGMENT_BITS].sum())
        # Fraction of fingerprints at each Hamming distance from each bin, accumulated one bit at a time.
        self.shares = np.zeros((max_bits + 1, len(histogram)), np.float32)
        self.shares[0] = histogram / self.total
        for bit in range(SEGMENT_BITS):
            self.shares[1:] += self.shares[:-1, np.arange(len(histogram)) ^ 1 << bit]

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by [part, threshold + 1, query]."""
        counts_by_distance = np.zeros(
            (len(self.parts), self.max_bits + 1, len(queries))
        )
        counts_by_distance[:, 0] = self.total
        for part, bins in iter_histogram_bins(queries, self.parts):
            counts, fractions = counts_by_distance[part], self.shares[:, bins]
            counts_by_distance[part] = [
                sum(counts[d - k] * fractions[k] for k in range(d + 1))
                for d in range(len(fractions))
            ]
        probe_counts = np.array(
            [
                [math.comb(len(bits), d) for d in range(self.max_bits + 1)]
                for bits in self.parts
            ]
        )
        cumulative_costs = np.cumsum(
            counts_by_distance + PROBE_COST * probe_counts[:, :, None], axis=1
        )
        return np.pad(cumulative_costs, [(0, 0), (1, 0), (0, 0)])

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return minimum-cost thresholds by [part, query], allocating max_bits + 1 units by dynamic programming."""
        costs = self.costs(queries)
        budget = self.max_bits + 1
        min_costs, choices = costs[0], []
        for part_costs in costs[1:]:
            options = [
                min_costs[allocated::-1] + part_costs[: allocated + 1]
                for allocated in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(queries), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(queries))])
            remaining = remaining - allocations[-1]
        return np.array([remaining, *reversed(allocations)]) - 1

    def probes(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket keys to probe and their queries. Each fingerprint has one bucket per mask in `masks`."""
        for bits, mask, thresholds in zip(
            self.parts, self.masks, self.thresholds(queries), strict=True
        ):
            for distance in range(thresholds.max() + 1):
                active_queries = queries[thresholds >= distance]
                flip_masks = _build_bitmasks(bits, distance)
                yield (
                    (active_queries & mask)[:, None] ^ flip_masks
                ).ravel(), np.repeat(active_queries, len(flip_masks))


def _build_bitmasks(bits: BitPositions, n_set_bits: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in subset) for subset in combinations(bits, n_set_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def find_spanning_edges(
    probes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    entries: np.ndarray,
    max_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its range of entries and return a minimal edge set preserving the connected components."""
    nodes, node_indices = np.unique(
        np.concatenate([probes, entries]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    for chunk in slice_by_size(ends - starts, 1 << 18):
        entry_indices = expand_ranges(starts[chunk], ends[chunk])
        probe_indices = np.repeat(
            np.arange(chunk.start, chunk.stop), ends[chunk] - starts[chunk]
        )
        is_match = (
            np.bitwise_count(
                (probes[probe_indices] ^ entries[entry_indices]).view(np.uint64)
            )
            <= max_bits
        )
        _union(
            parents,
            node_indices[probe_indices[is_match]],
            node_indices[len(probes) + entry_indices[is_match]],
        )
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[_find_roots(parents, np.flatnonzero(has_parent))]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != nodes).any():
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes
