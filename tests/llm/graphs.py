"""Flood-fill connected components, used as a reference for the distributed implementation."""

from collections import defaultdict


def label_components(edges) -> dict:
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier.extend(neighbours[node])
    return labels
