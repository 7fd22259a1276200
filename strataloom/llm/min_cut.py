"""Exact binary labelling using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Sequence

_EPSILON = 1e-9


def min_cut_labels(
    gains: Sequence[float], edges: Sequence[tuple[int, int, float]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A node costs the absolute value of its gain if the gain is positive and the label is false, or if the gain is
    negative and the label is true. An edge ``(node, node, weight)`` costs its weight if the two labels differ. Gains
    therefore act as source or sink capacities, and the true nodes are those reachable from the source in the residual
    graph at maximum flow.
    """
    supply = list(gains)
    residual = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0.0) + weight
    labels = [False] * len(supply)
    for root in range(len(supply)):
        while supply[root] > _EPSILON and not labels[root]:
            _augment(root, supply, residual, labels)
    return labels


def _augment(
    root: int, supply: list[float], residual: list[dict[int, float]], labels: list[bool]
) -> None:
    """Push flow from ``root`` to the sink along a shortest augmenting path.

    If there is none, no later path can use the visited nodes, so they are labelled true and skipped in later searches.
    """
    parents, queue = {root: root}, deque([root])
    while queue and supply[queue[0]] >= -_EPSILON:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity > _EPSILON
                and neighbour not in parents
                and not labels[neighbour]
            ):
                parents[neighbour] = node
                queue.append(neighbour)
    if not queue:
        for node in parents:
            labels[node] = True
        return

    path, node = [], queue[0]
    while node != root:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(supply[root], -supply[queue[0]], *(residual[u][v] for u, v in path))
    supply[root] -= flow
    supply[queue[0]] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
