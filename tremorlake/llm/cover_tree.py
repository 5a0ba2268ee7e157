"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014) within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tremorlake.llm.arrays import concat_ranges

# The covering radius shrinks by this factor at each level (Beygelzimer et al., 2006).
BASE = 1.3
# Relative tolerance that widens the bounds so floating-point rounding never prunes a valid result.
EPSILON = 1e-6


class CoverTree:
    """An array-backed cover tree. Node 0 is the root, and a node's children have consecutive indices.

    Each node is centred on `point`, with all descendants within `radius` of it. Its first child has the same
    centre. Children are more than `radius / BASE` apart, and each covers its descendants within that distance.
    Duplicate points are sibling leaves.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        nodes = [np.arange(len(vectors))]
        node_records = []
        for members in nodes:
            radius, children = self._split(members) if len(members) > 1 else (0.0, [])
            node_records.append((members[0], radius, len(nodes), len(children)))
            nodes += children
        self.point, self.radius, self.first_child, self.child_count = map(
            np.array, zip(*node_records, strict=True)
        )

    def _split(self, members: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Return the radius around the first member and a greedy split into children, each with its centre first."""
        offsets = self.vectors[members] - self.vectors[members[0]]
        sq_distances = np.einsum("ij,ij->i", offsets, offsets)
        if not sq_distances.any():
            return 0.0, list(members[:, None])
        radius = np.sqrt(sq_distances.max())
        sq_child_radius = sq_distances.max() / BASE**2
        children = []
        while len(members):
            is_covered = (
                sq_distances + sq_distances[0] - 2 * (offsets @ offsets[0])
                <= sq_child_radius
            )
            children.append(members[is_covered])
            members = members[~is_covered]
            offsets = offsets[~is_covered]
            sq_distances = sq_distances[~is_covered]
        return radius, children

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])


def search(
    query_tree: CoverTree, data_tree: CoverTree, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query point with the candidate data points for its top `k`, including ties.

    Each query node tracks its candidate data nodes. These have distinct centres, so the k-th highest of their
    score lower bounds is a lower bound on the k-th best score of every query under that node. A data node is pruned
    when its upper bound, given both covering radii, is below that threshold. The larger-radius side is expanded next.
    """
    root = np.zeros(1, np.int64)
    stack = [(0, root, -np.inf)]
    while stack:
        query_node, nodes, threshold = stack.pop()
        centre = query_tree.point[query_node]
        query_radius = query_tree.radius[query_node]
        query_vector = query_tree.vectors[centre]
        max_query_norm = query_tree.norms[centre] + query_radius
        scores = data_tree.vectors[data_tree.point[nodes]] @ query_vector
        while True:
            norms = data_tree.norms[data_tree.point[nodes]]
            radii = data_tree.radius[nodes]
            margins = query_radius * norms + EPSILON * max_query_norm * (norms + radii)
            if len(nodes) >= k:
                threshold = max(threshold, np.partition(scores - margins, -k)[-k])
            is_candidate = scores + margins + max_query_norm * radii >= threshold
            min_expand_radius = max(query_radius, radii[is_candidate].max() / BASE)
            to_expand = (
                is_candidate
                & (data_tree.child_count[nodes] > 0)
                & (radii >= min_expand_radius)
            )
            children, nodes, scores = (
                data_tree.children(nodes[to_expand]),
                nodes[is_candidate & ~to_expand],
                scores[is_candidate & ~to_expand],
            )
            if not len(children):
                break
            nodes, scores = np.append(nodes, children), np.append(
                scores, data_tree.vectors[data_tree.point[children]] @ query_vector
            )
        if query_tree.child_count[query_node]:
            stack += [
                (child, nodes, threshold)
                for child in query_tree.children(np.array([query_node]))
            ]
        else:
            yield centre, data_tree.point[nodes]
