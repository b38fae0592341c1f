"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, with thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within distance d are then within the threshold in at least one partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
# Histograms are computed over sub-partitions of at most this many bits.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100


def bits_of(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def project(bits: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each row into an integer."""
    return bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))


def partition_count(fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count. Fewer partitions mean more probes but fewer false positives."""

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        allocations = (
            len(allocation) for allocation in np.array_split(range(distance + 1), count)
        )
        num_probes = sum(
            math.comb(width, flips)
            for allocation in allocations
            for flips in range(allocation)
        )
        return num_probes * (PROBE_COST + fingerprints / 2**width)

    return min(range(2, max(2, distance + 1) + 1), key=estimate_cost)


def partition_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, count: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into ``count`` partitions of near-equal size.

    A fingerprint with a frequent value in one partition can allocate its distance budget to the others.

    Args:
        cooccurrences: For each pair of bits, the number of fingerprints with both set.
    """
    joint_probs = cooccurrences / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(range(FINGERPRINT_BITS), count)):
        members = []
        while len(members) < size:
            members.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(1)
                    .argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / PIECE_BITS))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds for each query by dynamic programming over partitions.

    Args:
        costs: Costs indexed by partition, threshold (from -1 to the distance) and query.

    Returns:
        Thresholds indexed by partition and query.
    """
    _, num_levels, num_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        min_costs = np.stack([option.min(0) for option in options])
        backpointers.append(np.stack([option.argmin(0) for option in options]))
    remaining_budget = np.full(num_queries, num_levels - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining_budget, np.arange(num_queries)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.stack([remaining_budget, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to estimate the candidate count of a probe.

    Attributes:
        rings: Fingerprint counts at each Hamming distance from each value, by partition and sub-partition.
    """

    distance: int
    total: int
    partitions: list[np.ndarray]
    rings: list[list[np.ndarray]]

    @classmethod
    def from_histograms(
        cls,
        distance: int,
        num_fingerprints: int,
        partitions: list[np.ndarray],
        histograms: np.ndarray,
    ) -> "SearchPlan":
        histogram_iter = iter(histograms)
        distance_counts = [
            [
                _count_by_hamming_distance(
                    next(histogram_iter), len(subpartition), distance
                )
                for subpartition in split_partition(partition)
            ]
            for partition in partitions
        ]
        return cls(distance, num_fingerprints, partitions, distance_counts)

    def homes(self, bits: np.ndarray) -> list[np.ndarray]:
        """Return the bucket keys under which the fingerprints are indexed in each partition."""
        return [
            index << 32 | project(bits, partition)
            for index, partition in enumerate(self.partitions)
        ]

    def probes(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield fingerprint row indices and the bucket keys to probe for them."""
        costs = np.stack(
            [
                self._costs(bits, *partition_stats)
                for partition_stats in zip(self.partitions, self.rings)
            ]
        )
        for partition, bucket_keys, thresholds in zip(
            self.partitions, self.homes(bits), allocate_thresholds(costs)
        ):
            for flips in range(thresholds.max() + 1):
                row_indices = np.flatnonzero(thresholds >= flips)
                masks = [
                    sum(c) for c in combinations(1 << np.arange(len(partition)), flips)
                ]
                yield np.repeat(row_indices, len(masks)), (
                    bucket_keys[row_indices, None] ^ masks
                ).ravel()

    def _costs(
        self, bits: np.ndarray, partition: np.ndarray, distance_counts: list
    ) -> np.ndarray:
        """Estimate probe and verification cost per threshold, assuming independent sub-partitions."""
        distances = range(self.distance + 1)
        candidate_counts, *remaining_counts = (
            c[:, project(bits, p)]
            for c, p in zip(distance_counts, split_partition(partition))
        )
        for counts in remaining_counts:
            candidate_counts = np.stack(
                [
                    (candidate_counts[: d + 1] * counts[d::-1]).sum(0) / self.total
                    for d in distances
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(partition), flips)] for flips in distances]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                np.cumsum(candidate_counts + PROBE_COST * probe_counts, axis=0),
            ]
        )


def _count_by_hamming_distance(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    distance_counts = np.zeros((distance + 1, len(values)), np.float32)
    distance_counts[0] = histogram[values]
    for bit in range(width):
        distance_counts[1:] += distance_counts[:-1, values ^ (1 << bit)]
    return distance_counts
