"""Union-find for bounded subgraphs processed within a single task."""

import numpy as np

# Maximum number of edges that any graph operation assigns to one task.
MAX_EDGES_PER_TASK = 250_000


def edges_per_task(edge_count: int, max_edges: int = MAX_EDGES_PER_TASK) -> int:
    """Return the per-task edge limit, capped at half the graph so small and large graphs take the same code path."""
    return max(1, min(max_edges, (edge_count + 1) // 2))


class DisjointSets:
    """Union-find over integers, where each set is represented by its smallest member."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def find(self, member: int) -> int:
        parent = self._parent
        root = member
        while root in parent:
            root = parent[root]
        while member != root:
            parent[member], member = root, parent[member]
        return root

    def unite(self, a: int, b: int) -> bool:
        """Merge the sets containing `a` and `b`. Return False if they were already in the same set."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self._parent[max(a, b)] = min(a, b)
        return a != b


def union_in_order(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the edges that merge two sets when processed in order, and each node's set representative.

    Nodes are numbered from 0. All sets select their first outgoing edge in one vectorized step, which picks the same
    edges as a sequential pass without allocating a Python object per node.
    """
    merge_mask = np.zeros(len(a), bool)
    representatives = np.arange(node_count)
    edge_ids = np.arange(len(a))
    while (is_crossing := a != b).any():
        a = a[is_crossing]
        b = b[is_crossing]
        edge_ids = edge_ids[is_crossing]
        first_edge = np.full(node_count, len(edge_ids))
        for endpoints in (a, b):
            np.minimum.at(first_edge, endpoints, np.arange(len(edge_ids)))
        active_sets = np.flatnonzero(first_edge < len(edge_ids))
        selected_edges = first_edge[active_sets]
        merge_mask[edge_ids[selected_edges]] = True
        neighbors = a[selected_edges] + b[selected_edges] - active_sets
        parents = np.arange(node_count)
        # When two sets select the same edge, the one with the smaller id remains a root.
        parents[active_sets] = np.where(
            first_edge[neighbors] == selected_edges,
            np.minimum(active_sets, neighbors),
            neighbors,
        )
        roots = find_roots(parents)
        a = roots[a]
        b = roots[b]
        representatives = roots[representatives]
    return merge_mask, representatives


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of every node in a forest, where a root is its own parent."""
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents
