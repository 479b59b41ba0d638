"""Minimum-cost flow from sources to capacity-limited sinks, solved by successive shortest paths."""

from __future__ import annotations

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the integer matrix ``flow[source, sink]`` that routes all supplies at minimum total cost.

    ``costs`` holds the non-negative integer unit cost of each edge. Each iteration saturates the cheapest augmenting
    path from a source with remaining supply to a sink with spare capacity, which may cancel earlier flow.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"A capacity of {capacities.sum()} cannot hold {supplies.sum()}"
        )
    if (costs < 0).any():
        raise ValueError("Costs cannot be negative")
    excess = supplies.astype(np.int64)
    spare_capacity = capacities.astype(np.int64)
    flow = np.zeros(costs.shape, np.int64)

    def augment(sources: list[int], sinks: list[int]) -> None:
        """Increase the flow from ``sources[i]`` to ``sinks[i]`` and decrease its flow to ``sinks[i + 1]``."""
        bottleneck = min(
            excess[sources[-1]],
            spare_capacity[sinks[0]],
            *flow[sources[:-1], sinks[1:]],
        )
        flow[sources, sinks] += bottleneck
        flow[sources[:-1], sinks[1:]] -= bottleneck
        excess[sources[-1]] -= bottleneck
        spare_capacity[sinks[0]] -= bottleneck

    for source, sink in np.argwhere(costs == 0):
        augment([source], [sink])
    while excess.any():
        augment(*_find_augmenting_path(excess > 0, spare_capacity > 0, flow > 0, costs))
    return flow


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual graph and return the shortest path's sources and sinks in reverse order."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_parents = np.full(len(has_supply), -1)
    sink_parents = np.full(len(has_capacity), -1)

    def relax_edges(
        dist: np.ndarray, parents: np.ndarray, candidates: np.ndarray
    ) -> bool:
        improved = candidates.min(axis=1) < dist
        dist[improved], parents[improved] = candidates[improved].min(
            axis=1
        ), candidates[improved].argmin(axis=1)
        return bool(improved.any())

    while relax_edges(sink_dist, sink_parents, costs.T + source_dist):
        relax_edges(
            source_dist, source_parents, np.where(has_flow, sink_dist - costs, np.inf)
        )

    sources = []
    sinks = []
    sink = int(np.where(has_capacity, sink_dist, np.inf).argmin())
    while sink >= 0:
        sinks.append(sink)
        sources.append(int(sink_parents[sink]))
        sink = int(source_parents[sources[-1]])
    return sources, sinks
