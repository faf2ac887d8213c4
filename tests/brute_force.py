"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import permutations
from statistics import fmean

import numpy as np


def highest_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the highest node ID in its connected component."""
    neighbors = defaultdict(list)
    for src, dst in edges:
        neighbors[src].append(dst)
        neighbors[dst].append(src)
    component_ids: dict[int, int] = {}
    for root in sorted(nodes, reverse=True):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def adjusted_averages(
    scores: Sequence[tuple[int, str, int]], iterations: int = 10
) -> list[tuple]:
    """Compute each exam's count, mean and adjusted mean from ``(student, exam, score)`` rows."""
    scores_by_student = defaultdict(list)
    scores_by_exam = defaultdict(list)
    for student, exam, score in scores:
        scores_by_student[student].append((exam, score))
        scores_by_exam[exam].append((student, score))

    def compute_mean_residuals(groups: dict, estimates: dict) -> dict:
        return {
            key: fmean(value - estimates[other_key] for other_key, value in rows)
            for key, rows in groups.items()
        }

    exam_effects = dict.fromkeys(scores_by_exam, 0.0)
    for _ in range(iterations):
        exam_effects = compute_mean_residuals(
            scores_by_exam, compute_mean_residuals(scores_by_student, exam_effects)
        )
    overall_mean = fmean(score for _, _, score in scores) if scores else None
    return [
        (
            exam,
            len(rows),
            fmean(score for _, score in rows),
            overall_mean + exam_effects[exam],
        )
        for exam, rows in scores_by_exam.items()
    ]


def area_under_roc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Compute ROC AUC: the fraction of pairs where the positive scores higher (ties count half)."""
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def compute_dependency_metrics(
    rows: Sequence[tuple], column_names: Sequence[str]
) -> list[tuple]:
    """Count distinct determinant values, conflicts and violating rows per ordered column pair."""
    metrics = []
    for (i, determinant), (j, dependent) in permutations(enumerate(column_names), 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            value_counts[row[i]][row[j]] += 1
        conflict_count = sum(len(counts) > 1 for counts in value_counts.values())
        violation_count = sum(
            counts.total() - max(counts.values()) for counts in value_counts.values()
        )
        metrics.append(
            (
                determinant,
                dependent,
                len(value_counts),
                conflict_count,
                violation_count,
                violation_count == 0,
            )
        )
    return metrics
