"""Optimal binary labelling of graph nodes via minimum cut (Greig et al., 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total ``gains`` minus the total weight of the cut edges.

    A positive gain is a source-to-node capacity and a negative gain is a node-to-sink capacity. Flow
    is pushed along shortest augmenting paths until none remain, and the nodes still reachable from
    the source are selected. Ties are broken in favour of the smallest set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    in_source_set = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not in_source_set[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, in_source_set
            )
            if end is None:
                # No later augmenting path can leave these nodes either, so their labels are final.
                for node in predecessors:
                    in_source_set[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return in_source_set


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    in_source_set: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS and return the predecessor map and the first node with residual sink capacity, if any."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not in_source_set[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
