"""Vantage-point trees over 64-bit fingerprints, with vectorized traversal.

Distances between unrelated fingerprints concentrate around 32, so over half of all 3-bit radius
searches would cross any given boundary. However, fingerprints that close differ by at most 1 bit in
one of their halves. Building one tree per half allows pruning with that smaller search radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HALF_MASKS = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_ALL_BITS = HALF_MASKS[0] | HALF_MASKS[1]
_MIN_SPLIT_BALANCE = 0.05


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


class _Boundary(NamedTuple):
    """A ball around a vantage point under the mask ``bits``, with search radius ``reach``."""

    vantage: np.uint64
    bits: np.uint64
    reach: int
    radius: int = 0

    def away(self, points: np.ndarray) -> np.ndarray:
        return hamming_distances(points & self.bits, self.vantage & self.bits)

    def halving(self, points: np.ndarray) -> tuple["_Boundary", np.ndarray]:
        """Return the boundary that splits the points most evenly, and a mask of those inside it."""
        distances = self.away(points)
        radius = int(
            np.abs(2 * np.cumsum(np.bincount(distances)) - len(points)).argmin()
        )
        return self._replace(radius=radius), distances <= radius


class _Split(NamedTuple):
    boundary: _Boundary
    inner: "_Split | int"
    first_outer_leaf: int
    outer: "_Split | int"


class HammingTree:
    """Index for finding ``points`` within ``max_distance`` bits, at most half of them in ``half_mask``.

    Partitions the fingerprint space into numbered leaves of at most ``leaf_size`` points each.
    The points must be distinct. ``leaves`` holds the point indices for each leaf.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        max_distance: int,
        half_mask: np.uint64,
    ) -> None:
        self.leaves: list[np.ndarray] = []
        rng = np.random.default_rng(0)

        def build_subtree(indices: np.ndarray) -> _Split | int:
            if len(indices) <= leaf_size:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            node_points = points[indices]
            vantage = node_points[rng.integers(len(node_points))]
            boundary, inside = _Boundary(vantage, half_mask, max_distance // 2).halving(
                node_points
            )
            if not _MIN_SPLIT_BALANCE < inside.mean() < 1 - _MIN_SPLIT_BALANCE:
                # Near-duplicates may be identical in one half, so fall back to splitting on all bits.
                boundary, inside = _Boundary(vantage, _ALL_BITS, max_distance).halving(
                    node_points
                )
            return _Split(
                boundary,
                build_subtree(indices[inside]),
                len(self.leaves),
                build_subtree(indices[~inside]),
            )

        self._root = build_subtree(np.argsort(points))

    def homes(self, probes: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each fingerprint belongs to."""
        leaf_ids = np.zeros(len(probes), np.int32)
        for leaf, indices in self._walk(probes, leaf_ids.copy(), with_neighbours=False):
            leaf_ids[indices] = leaf
        return leaf_ids

    def overlaps(
        self, probes: np.ndarray, min_leaf_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the probes that may have a neighbour in it.

        By the triangle inequality, a neighbour's distance from a vantage point is within the search
        radius of the probe's. Each probe skips leaves below its entry in ``min_leaf_ids``, so passing
        the probes' own leaves searches each pair in one direction only.
        """
        return self._walk(probes, min_leaf_ids, with_neighbours=True)

    def _walk(
        self, probes: np.ndarray, min_leaf_ids: np.ndarray, with_neighbours: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        stack = [(self._root, np.arange(len(probes)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            distances = node.boundary.away(probes[indices])
            radius = node.boundary.radius
            max_distance = node.boundary.reach if with_neighbours else 0
            visit_inner = (distances <= radius + max_distance) & (
                min_leaf_ids[indices] < node.first_outer_leaf
            )
            stack += [
                (node.outer, indices[distances + max_distance > radius]),
                (node.inner, indices[visit_inner]),
            ]
