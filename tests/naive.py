"""Brute-force reference implementations that follow the definitions directly, and synthetic test data generators."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def skewed_rows(
    seed: int, ids: int = 24, members: int = 16, density: float = 0.2
) -> list[tuple[str, str]]:
    """Generate distinct ``(id, member)`` rows where two ids have most members and two members appear in most sets."""
    rng = random.Random(seed)
    return [
        (f"i{i}", f"m{m}")
        for i in range(ids)
        for m in range(members)
        if rng.random() < (0.85 if i < 2 or m < 2 else density)
    ]


def group_into_sets(rows) -> dict:
    sets = defaultdict(set)
    for key, member in rows:
        sets[key].add(member)
    return dict(sets)


def pairwise_overlaps(rows) -> list[tuple]:
    """Return ``(lower id, higher id, intersection size, Jaccard similarity)`` for each pair of overlapping sets."""
    sets = group_into_sets(rows)
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap
    ]


def itemsets(baskets, min_support) -> dict[tuple, int]:
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def rating_profiles(ratings) -> dict:
    """Group ``(key, other_id, stars)`` rows into ``{key: {other_id: stars}}``."""
    profiles = defaultdict(dict)
    for key, other_id, stars in ratings:
        profiles[key][other_id] = stars
    return dict(profiles)


def mean(values) -> float:
    values = list(values)
    return sum(values) / len(values)


def weight(left: dict, right: dict) -> float:
    common_keys = left.keys() & right.keys()
    x, y = (
        [profile[key] - mean(profile.values()) for key in common_keys]
        for profile in (left, right)
    )
    norm_product = math.hypot(*x) * math.hypot(*y)
    return (
        round(sum(a * b for a, b in zip(x, y)) / norm_product, 9)
        if norm_product
        else 0.0
    )


def user_based(ratings, user, business) -> float:
    profiles = rating_profiles(ratings)
    if user not in profiles:
        return 3.0
    neighbours = [
        (
            weight(profiles[user], profile),
            profile[business] - mean(v for b, v in profile.items() if b != business),
        )
        for profile in profiles.values()
        if business in profile and len(profile) > 1
    ]
    total_weight = sum(abs(w) for w, _ in neighbours)
    user_mean = mean(profiles[user].values())
    return (
        min(
            5.0,
            max(
                1.0,
                user_mean
                + sum(w * deviation for w, deviation in neighbours) / total_weight,
            ),
        )
        if total_weight
        else user_mean
    )


def _predict_from_item_neighbours(ratings, user, business, weight_fn) -> float:
    profiles = rating_profiles((b, u, stars) for u, b, stars in ratings)
    if business not in profiles:
        return 3.0
    target_profile = profiles[business]
    neighbours = [
        (weight_fn(target_profile, profile), profile[user])
        for profile in profiles.values()
        if user in profile
    ]
    total_weight = sum(w for w, _ in neighbours)
    return (
        sum(w * stars for w, stars in neighbours) / total_weight
        if total_weight
        else mean(target_profile.values())
    )


def item_based(ratings, user, business) -> float:
    return _predict_from_item_neighbours(
        ratings, user, business, lambda a, b: w if (w := weight(a, b)) > 0.1 else 0
    )


def jaccard_based(ratings, user, business) -> float:
    def compute_jaccard_weight(a, b):
        similarity = len(a.keys() & b.keys()) / len(a.keys() | b.keys())
        return similarity if a is not b and similarity >= 0.2 else 0

    return _predict_from_item_neighbours(
        ratings, user, business, compute_jaccard_weight
    )


def all_shortest_paths(edges) -> dict[tuple, list[tuple]]:
    """Return all shortest paths for each ordered pair of connected vertices."""
    neighbours = group_into_sets([*edges, *((b, a) for a, b in edges)])
    paths_by_pair = {}
    for root in neighbours:
        paths = [(root,)]
        while paths:
            for path in paths:
                paths_by_pair.setdefault((root, path[-1]), []).append(path)
            paths = [
                (*path, vertex)
                for path in paths
                for vertex in neighbours[path[-1]]
                if (root, vertex) not in paths_by_pair
            ]
    return paths_by_pair


def credits(edges, roots=None) -> dict[tuple, Fraction]:
    totals = defaultdict(Fraction)
    for (root, _), paths in all_shortest_paths(edges).items():
        if roots is None or root in roots:
            for path in paths:
                for edge in zip(path, path[1:]):
                    totals[edge] += Fraction(1, len(paths))
    return dict(totals)


def loads(edges, roots) -> list[tuple]:
    """Return ``(src, dst, forward credit, backward credit, sum of squared per-root credits)`` for each edge."""
    root_credits = defaultdict(Fraction)
    for (root, _), paths in all_shortest_paths(edges).items():
        for path in paths if root in roots else []:
            for edge in zip(path, path[1:]):
                root_credits[root, edge] += Fraction(1, len(paths))
    rows = []
    for a, b in edges:
        forward, backward = (
            [root_credits[root, edge] for root in roots] for edge in ((a, b), (b, a))
        )
        rows.append(
            (
                a,
                b,
                float(sum(forward)),
                float(sum(backward)),
                float(sum(n * n for n in forward + backward)),
            )
        )
    return rows


def betweenness(edges) -> dict[tuple, Fraction]:
    return {
        edge: credit for edge, credit in credits(edges).items() if edge[0] < edge[1]
    }


def components(edges, vertices=()) -> dict:
    labels = {
        vertex: vertex
        for vertex in (*vertices, *(endpoint for edge in edges for endpoint in edge))
    }
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(edges, labels: dict) -> Fraction:
    degree_totals = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    n_internal = sum(labels[a] == labels[b] for a, b in edges)
    return Fraction(n_internal, len(edges)) - sum(
        Fraction(total, 2 * len(edges)) ** 2 for total in degree_totals.values()
    )


def girvan_newman(edges) -> tuple[list[tuple], dict]:
    """Return the edge removal trace and the community labels with the highest modularity."""
    remaining_edges = set(edges)
    labels = components(edges)
    trace, best_labels = [], labels
    while len(remaining_edges) > 1:
        scores = betweenness(remaining_edges)
        top_edge = min(
            remaining_edges, key=lambda edge: (-round(scores[edge], 6), edge)
        )
        remaining_edges.remove(top_edge)
        labels = components(remaining_edges, labels)
        score = modularity(edges, labels)
        trace.append(
            (
                len(trace) + 1,
                *top_edge,
                float(scores[top_edge]),
                len(set(labels.values())),
                float(score),
            )
        )
        if score >= modularity(edges, best_labels):
            best_labels = labels
    return trace, best_labels


def components_without_vertex(edges, vertex) -> dict:
    """Return the connected component labels after removing ``vertex``."""
    return components(
        [edge for edge in edges if vertex not in edge],
        components(edges).keys() - {vertex},
    )


def blocks(edges) -> list[tuple]:
    """Return ``(src, dst, first edge of the block, src_weight, dst_weight)`` for each edge.

    A block is a biconnected component: removing a single vertex never separates two of its edges.
    """
    labels = components(edges)
    labels_without = {
        vertex: components_without_vertex(edges, vertex) for vertex in labels
    }
    signatures = {
        (a, b): [labels_without[vertex][b if vertex == a else a] for vertex in labels]
        for a, b in edges
    }

    def compute_weight(vertex, neighbour):
        return list(labels.values()).count(labels[vertex]) - list(
            labels_without[vertex].values()
        ).count(labels_without[vertex][neighbour])

    return [
        (
            a,
            b,
            min(e for e in edges if signatures[e] == signatures[a, b]),
            compute_weight(a, b),
            compute_weight(b, a),
        )
        for a, b in edges
    ]


def clustered_edges(
    seed: int, clusters: int, size: int = 6, density: float = 0.6
) -> list[tuple[int, int]]:
    """Generate random clusters with shuffled ids, each linked to an earlier one by a shared vertex or 1-2 edges."""
    rng, edges = random.Random(seed), set()
    ids = rng.sample(range(clusters * size), clusters * size)
    for start in range(0, len(ids), size):
        cluster, n_links = ids[start : start + size], rng.choice([0, 1, 1, 2])
        if start:
            cluster += [rng.choice(ids[:start])] * (not n_links)
            edges |= {
                (rng.choice(ids[start - size : start]), rng.choice(cluster))
                for _ in range(n_links)
            }
        edges |= {
            *zip(cluster, cluster[1:]),
            *(edge for edge in combinations(cluster, 2) if rng.random() < density),
        }
    return sorted({tuple(sorted(edge)) for edge in edges})
