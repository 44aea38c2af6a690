"""Dense, single-machine reference implementations of the distributed operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd


def load_dense_counts(tables_dir: str) -> pd.DataFrame:
    """Load the valid RNA counts as a cell-by-gene matrix, sorted on both axes."""
    cell_ids = pd.read_parquet(f"{tables_dir}/cells.parquet").cell_id.sort_values()
    counts = pd.read_parquet(f"{tables_dir}/rna_counts.parquet").drop_duplicates()
    counts = counts[
        np.isfinite(counts.raw_count)
        & (counts.raw_count > 0)
        & counts.cell_id.isin(cell_ids)
    ]
    return (
        counts.pivot(index="cell_id", columns="gene", values="raw_count")
        .reindex(cell_ids)
        .fillna(0)
    )


def filter_detected_genes(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts[(counts > 0).sum(axis=1) >= 200]
    return counts.loc[:, (counts > 0).sum() >= 5]


def log_normalize(counts):
    return np.log1p(
        counts / np.asarray(counts).sum(axis=1, keepdims=True).clip(min=1e-300) * 10_000
    )


def standardize(values: np.ndarray) -> np.ndarray:
    """Z-score each column, clip to [-10, 10] and re-center."""
    std = values.std(axis=0, ddof=1)
    scaled = np.clip(
        (values - values.mean(axis=0)) / np.where(std > 0, std, 1), -10, 10
    )
    return scaled - scaled.mean(axis=0)


def principal_components(
    centered: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA loadings (one column per component) and their explained variances."""
    _, singular_values, vt = np.linalg.svd(centered, full_matrices=False)
    variances = singular_values[:n_components] ** 2 / (len(centered) - 1)
    loadings = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in vt[:n_components]]
    ).T
    return loadings[:, variances >= 1e-9], variances[variances >= 1e-9]


def distances_from(vectors: np.ndarray, point: int) -> np.ndarray:
    return np.sqrt(((vectors - vectors[point]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each row's ``k`` nearest other rows, breaking ties by lowest index."""
    neighbors, distances = [], []
    for point in range(len(vectors)):
        point_distances = distances_from(vectors, point)
        order = np.argsort(point_distances, kind="stable")
        neighbors.append(order[order != point][:k].copy())
        distances.append(point_distances[neighbors[-1]])
    return np.array(neighbors), np.array(distances)


def fuzzy_edges(
    neighbors: np.ndarray, distances: np.ndarray
) -> dict[tuple[int, int], float]:
    edges = defaultdict(float)
    for point, (knn_indices, knn_distances) in enumerate(zip(neighbors, distances)):
        shifted_distances = np.maximum(
            knn_distances - min(knn_distances[knn_distances > 0], default=0), 0
        )
        low, high = 0.0, 1e6
        for _ in range(
            80
            if (shifted_distances == 0).sum() < math.log2(15) < len(knn_distances)
            else 0
        ):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if np.exp(-shifted_distances / mid).sum() > math.log2(15)
                else (mid, high)
            )
        sigma = max(low, 0.001 * knn_distances.sum() / 15)
        for neighbor, dist in zip(knn_indices, shifted_distances):
            edge = (min(point, neighbor), max(point, neighbor))
            strength = math.exp(-dist / sigma) if dist else 1.0
            edges[edge] += strength - edges[edge] * strength
    return dict(edges)


def weighted_neighbors(rna: np.ndarray, protein: np.ndarray, k: int, n_candidates: int):
    """Return each point's RNA weight and a mapping from its candidate neighbors to their weighted similarity."""
    normalized = [
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (rna, protein)
    ]
    neighbors = [nearest(vectors, max(k, n_candidates))[0] for vectors in normalized]
    reverse_knn = [defaultdict(list), defaultdict(list)]
    for modality in range(2):
        for point, point_neighbors in enumerate(neighbors[modality][:, :k].tolist()):
            for neighbor in point_neighbors:
                reverse_knn[modality][neighbor].append(point)

    weights, similarities = [], []
    for point in range(len(rna)):
        candidates = np.union1d(neighbors[0][point], neighbors[1][point])
        scores, affinities = [], []
        for modality, vectors in enumerate(normalized):
            distances, knn = (
                distances_from(vectors, point),
                neighbors[modality][point, :k],
            )
            n_shared = Counter(
                other
                for neighbor in knn
                for other in reverse_knn[modality][neighbor]
                if other != point
            )
            least_shared = sorted(
                n_shared, key=lambda other: (n_shared[other], -distances[other])
            )[:20]
            rho = distances[knn[0]]
            bandwidth = max(
                (distances[least_shared].mean() if least_shared else rho) - rho, 1e-8
            )
            means = np.array(
                [
                    vectors[neighbors[m][point, :k]].mean(axis=0)
                    for m in (modality, 1 - modality)
                ]
            )
            within, cross = np.exp(
                -np.maximum(np.linalg.norm(means - vectors[point], axis=1) - rho, 0)
                / bandwidth
            )
            scores.append(within / (cross + 0.0001))
            affinities.append(
                np.exp(-np.maximum(distances[candidates] - rho, 0) / bandwidth)
            )
        weights.append(1 / (1 + math.exp(min(scores[1] - scores[0], 700))))
        similarities.append(
            dict(
                zip(
                    candidates,
                    weights[-1] * affinities[0] + (1 - weights[-1]) * affinities[1],
                )
            )
        )
    return np.array(weights), similarities


def modularity(edges: dict, labels, resolution: float) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0.0
    degrees = Counter()
    for (a, b), weight in edges.items():
        internal_weight += weight * (labels[a] == labels[b])
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    return internal_weight / total_weight - resolution * sum(
        (d / (2 * total_weight)) ** 2 for d in degrees.values()
    )


def louvain(edges: dict, resolution: float) -> dict:
    """Cluster the graph with the standard sequential Louvain algorithm."""
    adjacency = defaultdict(Counter)
    degrees = Counter()
    for (a, b), weight in edges.items():
        for src, dst in ((a, b), (b, a)):
            degrees[src] += weight
            adjacency[src][dst] += weight * (a != b)
    labels = {node: node for node in degrees}
    cluster_degrees = dict(degrees)
    scale = resolution / sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for node in degrees:
            cluster_weights = Counter({labels[node]: 1e-9})
            for neighbor, weight in adjacency[node].items():
                cluster_weights[labels[neighbor]] += weight
            cluster_degrees[labels[node]] -= degrees[node]
            best = max(
                cluster_weights,
                key=lambda c: cluster_weights[c]
                - scale * degrees[node] * cluster_degrees[c],
            )
            cluster_degrees[best] += degrees[node]
            moved, labels[node] = moved or best != labels[node], best
    if len(set(labels.values())) == len(labels):
        return labels
    contracted_edges = Counter()
    for (a, b), weight in edges.items():
        contracted_edges[labels[a], labels[b]] += weight
    contracted_labels = louvain(contracted_edges, resolution)
    return {node: contracted_labels[label] for node, label in labels.items()}


def all_clusters_connected(edges: dict, labels) -> bool:
    """Return whether every cluster of the nodes ``0 .. len(labels) - 1`` induces a connected subgraph."""
    parent = list(range(len(labels)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        if labels[a] == labels[b]:
            parent[find_root(a)] = find_root(b)
    return len({find_root(node) for node in range(len(labels))}) == len(set(labels))


def neighbor_preservation(embedding: np.ndarray, neighbors: np.ndarray) -> float:
    """Return the mean recall of true neighbors among each point's nearest 2% (at least 50) in the embedding."""
    k, recalls = max(50, len(embedding) // 50), []
    for point, true_neighbors in enumerate(neighbors):
        distances = distances_from(embedding, point)
        recalls.append(
            np.mean(distances[true_neighbors] <= np.partition(distances, k)[k])
        )
    return float(np.mean(recalls))


def roc_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(scores) - n_positive)
    )
