"""A vantage-point tree for batched nearest-neighbour search by cosine similarity.

It uses Euclidean distance between unit vectors, which gives the same ranking as cosine similarity
and satisfies the triangle inequality.
"""

from typing import NamedTuple

import numpy as np

from shelftally.llm.batches import find_run_boundaries

# Floating-point tolerances, so that neither branch pruning nor the leaf prefilter drops a tie.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-10


class _Split(NamedTuple):
    vantage: np.ndarray
    radius: float
    inner: "_Split | np.ndarray"
    outer: "_Split | np.ndarray"


class TopKNeighbours:
    """Running top-k distinct ids per query, by descending score. Empty slots score ``-inf``."""

    def __init__(self, n_queries: int, count: int) -> None:
        self.ids = np.zeros((n_queries, count), np.int64)
        self.scores = np.full((n_queries, count), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in candidates, keeping each id's best score. Ties go to the smaller id."""
        affected = np.unique(query_idx)
        count = self.ids.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(affected, count)])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        order = np.lexsort((-scores, ids, query_idx))
        order = order[find_run_boundaries(query_idx[order], ids[order])[:-1]]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        ranks = _positions_within_runs(query_idx[order])
        order = order[ranks < count]
        ranks = ranks[ranks < count]
        self.ids[query_idx[order], ranks] = ids[order]
        self.scores[query_idx[order], ranks] = scores[order]


class VectorTree:
    """An index over finite, non-zero ``vectors`` that returns up to ``count`` ids per query."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, count: int, leaf_size: int
    ) -> None:
        self._ids = ids
        self._count = count
        self._leaf_size = leaf_size
        self._vectors, self._norms = _scale_vectors(vectors)
        self.compared = 0
        self._root = self._grow(self._contenders(), np.random.default_rng(0))

    def _contenders(self) -> np.ndarray:
        """Return the rows to index, dropping duplicate vectors that smaller ids always outrank."""
        as_bytes = self._vectors.view(f"V{self._vectors.strides[0]}").ravel()
        group_ids = np.unique(as_bytes, return_inverse=True)[1]
        order = np.lexsort((self._ids, group_ids))
        order = order[find_run_boundaries(group_ids[order], self._ids[order])[:-1]]
        return order[_positions_within_runs(group_ids[order]) <= self._count]

    def _grow(
        self, members: np.ndarray, rng: np.random.Generator
    ) -> _Split | np.ndarray:
        if len(members) <= self._leaf_size:
            return members
        vantage_idx = members[rng.integers(len(members))]
        vantage = self._vectors[vantage_idx] / self._norms[vantage_idx]
        distances = _cosine_to_euclidean(
            self._vectors[members] @ vantage / self._norms[members]
        )
        inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = [self._grow(members[half], rng) for half in (inner, outer)]
        return _Split(vantage, distances[outer[0]], *children)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, relaxation: float
    ) -> TopKNeighbours:
        """Return each query's nearest neighbours, excluding rows with the query's own id.

        A branch is pruned if ``relaxation`` times its distance lower bound exceeds the distance to
        the current k-th neighbour. A value of 1 is exact; otherwise each distance is within that
        factor of the true distance at the same rank. ``compared`` counts the pairs evaluated.
        """
        vectors, norms = _scale_vectors(vectors)
        unit_vectors = vectors / norms[:, None]
        top_k = TopKNeighbours(len(ids), self._count)

        def scan_leaf(leaf: np.ndarray, active_idx: np.ndarray) -> None:
            self.compared += len(leaf) * len(active_idx)
            approx_scores = (
                unit_vectors[active_idx] @ self._vectors[leaf].T / self._norms[leaf]
            )
            rows, columns = np.nonzero(
                approx_scores >= top_k.scores[active_idx, -1:] - _COSINE_TOLERANCE
            )
            ids_differ = ids[active_idx[rows]] != self._ids[leaf[columns]]
            query_idx = active_idx[rows[ids_differ]]
            candidate_idx = leaf[columns[ids_differ]]
            # Matmul rounding varies by position. Sum in a fixed order so equal vectors score equally.
            dots = np.zeros(len(candidate_idx))
            for query_coords, index_coords in zip(vectors.T, self._vectors.T):
                dots += query_coords[query_idx] * index_coords[candidate_idx]
            top_k.offer(
                query_idx,
                self._ids[candidate_idx],
                dots / (norms[query_idx] * self._norms[candidate_idx]),
            )

        def traverse(
            node: _Split | np.ndarray,
            active_idx: np.ndarray,
            lower_bounds: np.ndarray,
            is_first_pass: bool,
        ):
            """Search ``node``. The distance ``lower_bounds`` are negative for queries inside it."""
            search_radius = (
                _cosine_to_euclidean(top_k.scores[active_idx, -1]) / relaxation
                + _DISTANCE_TOLERANCE
            )
            should_visit = (
                lower_bounds < 0 if is_first_pass else lower_bounds <= search_radius
            )
            if not is_first_pass and not isinstance(node, _Split):
                should_visit &= lower_bounds >= 0
            active_idx = active_idx[should_visit]
            lower_bounds = lower_bounds[should_visit]
            if len(active_idx) and isinstance(node, _Split):
                margins = (
                    _cosine_to_euclidean(unit_vectors[active_idx] @ node.vantage)
                    - node.radius
                )
                traverse(
                    node.inner,
                    active_idx,
                    np.maximum(lower_bounds, margins),
                    is_first_pass,
                )
                traverse(
                    node.outer,
                    active_idx,
                    np.maximum(lower_bounds, -margins),
                    is_first_pass,
                )
            elif len(active_idx):
                scan_leaf(node, active_idx)

        # Scan each query's own leaf first to get a tight pruning bound for the rest of the tree.
        for is_first_pass in (True, False):
            traverse(
                self._root,
                np.arange(len(ids)),
                np.full(len(ids), -np.inf),
                is_first_pass,
            )
        return top_k


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled losslessly by powers of 2 to avoid overflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors, -exponents, dtype=np.float64)
    return scaled, np.sqrt(np.square(scaled).sum(axis=1))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    bounds = find_run_boundaries(keys)
    return np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
