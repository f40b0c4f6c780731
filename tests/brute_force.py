"""Brute-force reference implementations of the clustering algorithms, metrics and statistical tests."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from math import comb
from statistics import fmean

import numpy as np


def hamming_distance(first, second):
    return sum(a != b for a, b in zip(first, second))


def find_nearest_mode(row, modes):
    return min(
        range(len(modes)),
        key=lambda cluster_id: hamming_distance(row, modes[cluster_id]),
    )


def cao(rows, num_clusters):
    """Return the Cao initialization seeds, each with its density and distance to the nearest earlier seed."""
    counts = [Counter(values) for values in zip(*rows)]
    density = {
        row: sum(count[value] for count, value in zip(counts, row))
        for row in sorted(set(rows))
    }
    first = max(density, key=density.get)
    seeds = [(first, density[first], None)]
    while len(seeds) < min(num_clusters, len(density)):
        min_distance = {
            row: min(hamming_distance(row, seed[0]) for seed in seeds)
            for row in density
        }
        best = max(density, key=lambda row: density[row] * min_distance[row])
        seeds.append((best, density[best], min_distance[best]))
    return seeds


def update_modes(rows, modes):
    labels = [find_nearest_mode(row, modes) for row in rows]
    clusters = [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in range(len(modes))
    ]
    return [
        (
            tuple(
                max(sorted(set(values)), key=values.count) for values in zip(*members)
            )
            if members
            else mode
        )
        for members, mode in zip(clusters, modes)
    ]


def fit_kmodes(rows, modes, max_iterations=100):
    """Run k-modes and return the final modes and the iteration count."""
    for iteration in range(1, max_iterations + 1):
        modes, previous_modes = update_modes(rows, modes), modes
        if modes == previous_modes:
            return modes, iteration
    return modes, max_iterations


def fit_cao(rows, num_clusters):
    return fit_kmodes(rows, [seed[0] for seed in cao(rows, num_clusters)])


def compute_sizes_and_costs(rows, modes):
    labels = [find_nearest_mode(row, modes) for row in rows]
    return [
        (
            labels.count(cluster_id),
            sum(
                hamming_distance(row, mode)
                for row, label in zip(rows, labels)
                if label == cluster_id
            ),
        )
        for cluster_id, mode in enumerate(modes)
    ]


def label_encode(rows):
    return np.array(
        [
            [sorted(set(values)).index(value) for value in values]
            for values in zip(*rows)
        ]
    ).T


def mismatch_distances(rows):
    return sum(
        (codes[:, None] != codes[None, :]).astype(float)
        for codes in label_encode(rows).T
    )


def euclidean_distances(rows):
    return np.sqrt(
        sum((codes[:, None] - codes[None, :]) ** 2.0 for codes in label_encode(rows).T)
    )


def compute_silhouettes(distances, labels):
    """Return (cluster id, size, mean silhouette, overall mean silhouette) for each cluster."""
    labels, clusters, scores = np.array(labels), sorted(set(labels)), []
    for label, row in zip(labels, distances):
        num_peers = (labels == label).sum() - 1
        a = row[labels == label].sum() / max(num_peers, 1)
        b = min(row[labels == other].mean() for other in clusters if other != label)
        scores.append((b - a) / max(a, b) if num_peers and max(a, b) else 0.0)
    scores = np.array(scores)
    return [
        (
            label,
            int((labels == label).sum()),
            fmean(scores[labels == label]),
            fmean(scores),
        )
        for label in clusters
    ]


def adjusted_rand(first, second):
    same_cluster = [
        (first[i] == first[j], second[i] == second[j])
        for i, j in combinations(range(len(first)), 2)
    ]
    first_pairs = sum(a for a, _ in same_cluster)
    second_pairs = sum(b for _, b in same_cluster)
    expected = Fraction(first_pairs * second_pairs, len(same_cluster) or 1)
    denominator = Fraction(first_pairs + second_pairs, 2) - expected
    return (
        float((sum(a and b for a, b in same_cluster) - expected) / denominator)
        if denominator
        else 1.0
    )


def ks_test(first, second):
    """Return the two-sample Kolmogorov-Smirnov statistic and its exact p-value, by counting lattice paths."""
    n, m = len(first), len(second)
    max_diff = max(
        abs(sum(x <= v for x in first) * m - sum(y <= v for y in second) * n)
        for v in {*first, *second}
    )
    paths = Counter({(0, -1): 1})
    for i, j in product(range(n + 1), range(m + 1)):
        paths[i, j] = (
            paths[i - 1, j] + paths[i, j - 1] if abs(i * m - j * n) < max_diff else 0
        )
    return max_diff / (n * m), float(1 - Fraction(paths[n, m], comb(n + m, n)))


def area_under_curve(rows):
    churned = np.array([row.churn_probability for row in rows if row.churned])[:, None]
    retained = np.array([row.churn_probability for row in rows if not row.churned])[
        None, :
    ]
    return (
        float(((churned > retained) + (churned == retained) / 2).mean())
        if churned.size and retained.size
        else None
    )
