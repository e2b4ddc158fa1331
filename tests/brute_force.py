"""Naive single-machine reference implementations of the graph and vector algorithms, used as test oracles."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def build_adjacency(edges) -> dict[int, Counter]:
    """Build an undirected adjacency map with summed weights from `(a, b)` or `(a, b, weight)` edges."""
    adjacency = defaultdict(Counter)
    for a, b, *weight in edges:
        adjacency[a][b] += weight[0] if weight else 1
        adjacency[b][a] += weight[0] if weight else 1
    return dict(adjacency)


def hops(adjacency, source) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(edges) -> dict[int, int]:
    adjacency = build_adjacency(edges)
    component_ids = {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(hops(adjacency, node), node)
    return component_ids


def spanning_forest(edges) -> list[tuple]:
    trees, forest = {}, []
    for weight, a, b in sorted((weight, a, b) for a, b, weight in edges):
        tree_a = trees.setdefault(a, {a})
        tree_b = trees.setdefault(b, {b})
        if tree_a is not tree_b:
            tree_a |= tree_b
            trees |= dict.fromkeys(tree_b, tree_a)
            forest.append((a, b, weight))
    return forest


def pagerank(edges, damping: float = 0.85) -> dict[int, float]:
    adjacency = build_adjacency(edges)
    nodes = sorted(adjacency)
    if not nodes:
        return {}
    weights = np.array([[adjacency[a][b] for b in nodes] for a in nodes], dtype=float)
    system = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes))),
        )
    )


def modularity(edges, community) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes.update({community[a]: weight})
        volumes.update({community[b]: weight})
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def louvain_modularity(edges) -> float:
    adjacency = build_adjacency(edges)
    degree = {node: neighbours.total() for node, neighbours in adjacency.items()}
    total_degree = sum(degree.values())
    volume = dict(degree)
    community = {node: node for node in adjacency}
    moved = True
    while moved:
        moved = False
        for node, neighbours in adjacency.items():
            old_community = community[node]
            volume[old_community] -= degree[node]
            link_weights = Counter({old_community: 0})
            for neighbour, weight in neighbours.items():
                link_weights[community[neighbour]] += weight * (neighbour != node)
            community[node] = max(
                link_weights,
                key=lambda c: link_weights[c] * total_degree - volume[c] * degree[node],
            )
            volume[community[node]] += degree[node]
            moved |= community[node] != old_community
    if len(set(community.values())) == len(community):
        return modularity(edges, community)
    return louvain_modularity(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )


def pairwise_distances(matrix: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])


def top_k_similar(matrix: np.ndarray, count: int) -> list[tuple]:
    """Return `(row, rank, neighbour, cosine)` for each row's top `count` matches. Rows must be unit vectors."""
    matches = []
    for row, cosines in enumerate((matrix @ matrix.T).round(9)):
        ranked = sorted(
            (-cosine, other)
            for other, cosine in enumerate(cosines)
            if other != row and cosine > 0
        )
        matches += [
            (row, rank, other, -cosine)
            for rank, (cosine, other) in enumerate(ranked[:count], 1)
        ]
    return matches


def mutual_reachability_mst(matrix: np.ndarray, min_samples: int) -> list[tuple]:
    """Return the mutual reachability MST as edges between row indices, in ascending order of weight."""
    if len(matrix) < 2:
        return []
    dist = pairwise_distances(matrix).round(6)
    core = np.sort(dist, axis=1)[:, min(min_samples, len(matrix) - 1)]
    return spanning_forest(
        (a, b, max(dist[a, b], core[a], core[b]))
        for a, b in combinations(range(len(core)), 2)
    )


def hdbscan(matrix: np.ndarray, min_size: int) -> tuple[list[int], list[tuple]]:
    """Return row labels and each candidate cluster's `(depth, size, stability)` by removing MST edges one at a time."""
    labels, candidates = [-1] * len(matrix), []
    if len(matrix) < min_size:
        return labels, candidates

    def select_clusters(
        points: set, edges: list, birth_density: float, depth: int
    ) -> tuple[float, list[set]]:
        remaining, stability, children, exit_density = set(points), 0.0, [], {}
        while remaining:
            *edges, (a, _, weight) = edges
            density = 1 / weight if weight else math.inf
            component = set(hops(build_adjacency(edges), a))
            subclusters = [
                part
                for part in (component, remaining - component)
                if len(part) >= min_size
            ]
            removed = (
                remaining - subclusters[0] if len(subclusters) == 1 else set(remaining)
            )
            stability += (
                len(removed) * (density - birth_density)
                if density > birth_density
                else 0
            )
            exit_density |= dict.fromkeys(removed, density)
            if len(subclusters) == 2:
                children = [
                    select_clusters(
                        part, [e for e in edges if e[0] in part], density, depth + 1
                    )
                    for part in subclusters
                ]
            remaining -= removed
            edges = [edge for edge in edges if edge[0] in remaining]
        candidates.append((depth, len(points), stability))
        child_stability = sum(score for score, _ in children)
        if child_stability > stability:
            return child_stability, [
                cluster for _, clusters in children for cluster in clusters
            ]
        return stability, [
            (
                points
                if depth
                else {point for point in points if exit_density[point] == density}
            )
        ]

    _, clusters = select_clusters(
        set(range(len(matrix))), mutual_reachability_mst(matrix, min_size), 0.0, 0
    )
    for cluster_id, cluster in enumerate(sorted(clusters, key=min)):
        for point in cluster:
            labels[point] = cluster_id
    return labels, sorted(candidates)


def best_k_means_cost(matrix: np.ndarray, count: int, runs: int = 10) -> float:
    def squared_distances(centroids) -> np.ndarray:
        centroids = np.array(centroids)
        return np.maximum(
            (matrix**2).sum(1)[:, None]
            - 2 * matrix @ centroids.T
            + (centroids**2).sum(1),
            0,
        )

    costs = []
    for rng in map(np.random.default_rng, range(runs)):
        centroids = [rng.choice(matrix)]
        while len(centroids) < count:
            min_sq_dist = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(matrix, p=min_sq_dist / min_sq_dist.sum()))
        for _ in range(50):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                matrix[labels == cluster_id].mean(axis=0)
                for cluster_id in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)
