"""A KD-tree for exact maximum inner product search over integer vectors."""

from itertools import pairwise

import numpy as np

from rosterlake.llm.arrays import find_run_offsets

# Sentinel below any valid score. Marks an empty result slot or a node not in a query's queue.
NO_SCORE = np.iinfo(np.int64).min

_INT64_MAX = np.iinfo(np.int64).max


class KDTree:
    """A complete binary tree in which node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A node is split at the median of its widest dimension and stores a tight bounding box.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        n_leaves = 1 << (-(-len(ids) // max(leaf_rows, 2)) - 1).bit_length()
        self._first_leaf = n_leaves - 1
        self._ids, self._vectors = ids, vectors
        self._members = [np.arange(len(ids))]
        corners = []
        for node in range(2 * n_leaves - 1):
            rows = self._members[node]
            low = vectors[rows].min(axis=0)
            high = vectors[rows].max(axis=0)
            corners.append(np.concatenate([high, low]))
            if node < self._first_leaf:
                split_dim = np.argmax(high.astype(float) - low)
                mid = len(rows) // 2
                rows = rows[np.argpartition(vectors[rows, split_dim], mid)]
                self._members += [rows[:mid], rows[mid:]]
        self._corners = np.array(corners)

    def improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top-k ``scores`` and ``ids`` in place; return the leaf visit count.

        Both arrays have one row per query, sorted best first, so the last column is the top-k
        cutoff. Each query expands the queued node with the highest upper bound and stops once that
        bound is below the cutoff. Queries run in lockstep so that those at the same node share one
        matrix multiplication.
        """
        dtype = _select_exact_dtype(queries, self._vectors)
        vectors = self._vectors.astype(dtype)
        corners = self._corners.astype(dtype)
        # The upper bound uses the box maximum where the query is positive, else the box minimum.
        queries_by_sign = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(dtype)
        queries = queries.astype(dtype)
        queue = np.full((len(queries), len(corners)), NO_SCORE)
        queue[:, :1] = _inner_products(queries_by_sign, corners[:1])
        active, leaf_visits = np.arange(len(queries)), 0
        while len(active):
            nodes = queue[active].argmax(axis=1)
            bounds = queue[active, nodes]
            unpruned = np.flatnonzero(
                (bounds > NO_SCORE) & (bounds >= scores[active, -1])
            )
            unpruned = unpruned[np.argsort(nodes[unpruned])]
            active, nodes = active[unpruned], nodes[unpruned]
            queue[active, nodes] = NO_SCORE
            for start, end in pairwise(find_run_offsets(nodes).tolist()):
                node, query_rows = nodes[start], active[start:end]
                if node < self._first_leaf:
                    children = slice(2 * node + 1, 2 * node + 3)
                    queue[query_rows, children] = _inner_products(
                        queries_by_sign[query_rows], corners[children]
                    )
                    continue
                rows = self._members[node]
                leaf_scores = _inner_products(queries[query_rows], vectors[rows])
                leaf_scores[query_ids[query_rows, None] == self._ids[rows]] = NO_SCORE
                _merge_top_k(scores, ids, query_rows, leaf_scores, self._ids[rows])
                leaf_visits += len(query_rows)
        return leaf_visits


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Use float64 for speed when it is exact (no sum can reach 2**53), otherwise object."""
    max_abs = [
        max(int(matrix.max()), -int(matrix.min())) for matrix in (queries, vectors)
    ]
    return np.float64 if max_abs[0] * max_abs[1] * queries.shape[1] < 2**53 else object


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = np.clip(products, -_INT64_MAX, _INT64_MAX)
    return products.astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    kth_score = scores[rows, -1:]
    kth_id = ids[rows, -1:]
    needs_update = (
        (new_scores > kth_score) | ((new_scores == kth_score) & (new_ids < kth_id))
    ).any(axis=1)
    rows = rows[needs_update]
    new_scores = new_scores[needs_update]
    if len(rows):
        all_scores = np.hstack([scores[rows], new_scores])
        all_ids = np.hstack([ids[rows], np.broadcast_to(new_ids, new_scores.shape)])
        top_k = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
        scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
        ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
