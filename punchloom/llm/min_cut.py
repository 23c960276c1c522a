"""Binary node labelling of a small graph by minimum cut. This code runs on executors."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_labels(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of fewer true labels.

    A positive terminal weight is the capacity from the source to a node: the cost of labelling it
    false. A negative one is the capacity to the sink. An edge ``(a, b, capacity)`` gives the cost
    of labelling two nodes differently. Flow is pushed along shortest augmenting paths until none
    remain; nodes still reachable from the source in the residual graph are labelled true.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return the edges of a shortest path to the sink, in reverse order.

        If there is none, no visited node can ever reach the sink, so all are marked source-side.
        """
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in predecessors
                    and not source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in predecessors:
            source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side
