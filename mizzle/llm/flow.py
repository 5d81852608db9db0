"""Budget allocation across sources, and minimum-cost flow from document pools to sources."""

from collections import deque
from collections.abc import Sequence
from fractions import Fraction

STEPS_PER_EPOCH = 8


def allocate_capped_budget(
    weights: Sequence[float], caps: Sequence[int], budget: float | Fraction
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap proportionally."""
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(caps)
    budget = Fraction(budget)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_max_flow(
    pool_sizes: Sequence[int],
    pool_sources: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_epochs: int,
) -> list[dict[int, int]]:
    """Compute the minimum-cost maximum flow from each pool to the sources it belongs to.

    A pool's capacity is ``max_epochs`` times its size, split into steps of increasing cost. All
    other edges have zero cost, so any augmenting path from the cheapest step with residual capacity
    is a shortest path. The result is therefore optimal for every convex repetition cost.
    """
    network = _ResidualNetwork(pool_sources, quotas)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pool, size in enumerate(pool_sizes):
            capacity = size * step // STEPS_PER_EPOCH - sum(
                network.flows[pool].values()
            )
            while capacity and (pushed := network.augment(pool, capacity)):
                capacity -= pushed
    return network.flows


class _ResidualNetwork:
    """The residual network between pools and sources."""

    def __init__(
        self, pool_sources: Sequence[Sequence[int]], quotas: Sequence[int]
    ) -> None:
        self.flows = [dict.fromkeys(sources, 0) for sources in pool_sources]
        self._quotas, self._lacking = quotas, list(quotas)
        self._suppliers: list[list[int]] = [[] for _ in quotas]
        for pool, sources in enumerate(pool_sources):
            for source in sources:
                self._suppliers[source].append(pool)
        self._cut_off: set[int] = set()

    def augment(self, start_pool: int, capacity: int) -> int:
        """Push flow along one augmenting path and return the amount, or 0 if no path exists."""
        path = self._path_from(start_pool)
        if path is None:
            return 0
        end_pool, source, reroutes = path
        limits = [
            self.flows[old_pool][shared_source]
            for _, shared_source, old_pool in reroutes
        ]
        amount = min(capacity, self._lacking[source], *limits)
        for new_pool, shared_source, old_pool in reroutes:
            self.flows[new_pool][shared_source] += amount
            self.flows[old_pool][shared_source] -= amount
        self.flows[end_pool][source] += amount
        self._lacking[source] -= amount
        return amount

    def _path_from(
        self, start_pool: int
    ) -> tuple[int, int, list[tuple[int, int, int]]] | None:
        """Find an augmenting path by breadth-first search, or return None.

        Return the end pool, its source with the largest unmet fraction of quota, and the
        ``(new_pool, shared_source, old_pool)`` reroutes that free capacity in the end pool.
        """
        predecessors: dict[int, tuple[int, int, int] | None] = {start_pool: None}
        queue = deque([] if start_pool in self._cut_off else [start_pool])
        while queue:
            pool = queue.popleft()
            if unsaturated := [
                source for source in self.flows[pool] if self._lacking[source]
            ]:
                reroutes, path_pool = [], pool
                while reroute := predecessors[path_pool]:
                    reroutes.append(reroute)
                    path_pool = reroute[0]
                return pool, max(unsaturated, key=self._share_lacking), reroutes
            for source in self.flows[pool]:
                for neighbour in self._suppliers[source]:
                    is_unvisited = (
                        neighbour not in predecessors and neighbour not in self._cut_off
                    )
                    if is_unvisited and self.flows[neighbour][source]:
                        predecessors[neighbour] = pool, source, neighbour
                        queue.append(neighbour)
        # Saturated sources stay saturated, so these pools will never have an augmenting path again.
        self._cut_off.update(predecessors)
        return None

    def _share_lacking(self, source: int) -> float:
        return self._lacking[source] / self._quotas[source]
