"""Brute-force reference implementations used to verify the library's algorithms."""

from __future__ import annotations

import csv
import datetime
import io
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import suppress

import numpy as np


def parse_csv_records(file_id: int, body: str) -> list[tuple]:
    """Parse an input file's rows with the standard library's CSV reader."""
    rows = [fields for fields in csv.reader(io.StringIO(body, newline="")) if fields]
    return [
        (
            file_id,
            *(value or None for value in (fields + [""] * 9)[:9]),
            len(fields) == 9,
        )
        for fields in rows[1:]
    ]


def parse_lenient_date(text: str | None) -> datetime.date | None:
    for date_format in (
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y/%m/%d %H:%M:%S",
    ):
        with suppress(ValueError):
            return datetime.datetime.strptime(text or "", date_format).date()
    return None


def build_adjacency(groups: Iterable[Iterable[str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for group in map(set, groups):
        for node in group:
            adjacency[node] |= group - {node}
    return dict(adjacency)


def nearest_sources(
    adjacency: Mapping[str, set[str]], sources: Iterable[str]
) -> dict[str, tuple[int, str]]:
    """Return the minimum ``(hops, source)`` for each reachable node by relaxing edges until convergence."""
    nearest = {source: (0, source) for source in sources}
    while True:
        previous = dict(nearest)
        for node, (hops, source) in previous.items():
            for neighbour in adjacency.get(node, ()):
                nearest[neighbour] = min(
                    nearest.get(neighbour, (hops + 1, source)), (hops + 1, source)
                )
        if nearest == previous:
            return nearest


def pagerank(weights: np.ndarray) -> np.ndarray:
    num_nodes = len(weights)
    transitions = np.array(
        [
            row / row.sum() if row.sum() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    scores = np.ones(num_nodes) / max(num_nodes, 1)
    for _ in range(300):
        scores = 0.85 * scores @ transitions.reshape(num_nodes, num_nodes) + 0.15 / max(
            num_nodes, 1
        )
    return scores


def f_upper_tail(statistic: float, numerator_df: int, denominator_df: int) -> float:
    """Compute the F upper tail by integrating the beta density, with a substitution to remove its singularities."""
    angles = (np.arange(400_000) + 0.5) * (np.pi / 2) / 400_000
    log_density = (denominator_df - 1) * np.log(np.sin(angles)) + (
        numerator_df - 1
    ) * np.log(np.cos(angles))
    mass = np.exp(log_density - log_density.max())
    limit = np.arcsin(
        np.sqrt(denominator_df / (denominator_df + numerator_df * statistic))
    )
    return float(np.interp(limit, angles, (mass.cumsum() - mass / 2) / mass.sum()))


def logistic_probabilities(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    """Fit unpenalised logistic regression by Newton's method and predict probabilities for ``test_features``."""
    design, test_design = (
        np.column_stack([np.ones(len(rows)), rows])
        for rows in (features, test_features)
    )
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            (design.T * fitted * (1 - fitted)) @ design, design.T @ (labels - fitted)
        )
    return 1 / (1 + np.exp(-test_design @ weights))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
