"""Grading scheme configuration for a course."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, itemgetter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_score

NAME_COLUMNS = ("username", "first_name", "last_name")


@dataclass(frozen=True)
class Assessment:
    """A score column. Missing scores are imputed from the other assessments in its ``group``."""

    name: str
    group: str
    weight: float
    maximum: float
    expected_mean: float
    expected_std: float


@dataclass(frozen=True)
class Scheme:
    """A course's assessments, letter grade cutoffs in descending order, and flag string."""

    assessments: tuple[Assessment, ...]
    cutoffs: tuple[tuple[str, float], ...] = (
        ("A", 80),
        ("B", 70),
        ("C", 50),
        ("D", 40),
    )
    failing_letter: str = "F"
    flag: str = "AI_ISSUE"

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Scheme:
        """Build a scheme from parsed JSON. Only the ``assessments`` list is required.

        ``cutoffs`` maps each letter to its minimum grade, in any order.
        """
        fields = dict(config)
        fields["assessments"] = tuple(
            Assessment(**entry) for entry in config["assessments"]
        )
        if "cutoffs" in config:
            cutoffs = config["cutoffs"].items()
            fields["cutoffs"] = tuple(sorted(cutoffs, key=itemgetter(1), reverse=True))
        return cls(**fields)

    @property
    def names(self) -> list[str]:
        """The score column names, in order."""
        return [assessment.name for assessment in self.assessments]

    @property
    def groups(self) -> dict[str, list[str]]:
        """The score column names, keyed by assessment group."""
        groups: dict[str, list[str]] = {}
        for assessment in self.assessments:
            groups.setdefault(assessment.group, []).append(assessment.name)
        return groups

    def grade(self) -> Column:
        """Return the weighted sum of the scores rounded to a whole number, or null if any is null.

        Consecutive assessments of equal weight are summed before weighting. This order is part of
        the grading rule, because floating-point error can change how a sum near .5 is rounded.
        """
        weight_groups = groupby(
            self.assessments, key=lambda assessment: assessment.weight
        )
        terms = [
            weight * reduce(add, [F.col(item.name) for item in group])
            for weight, group in weight_groups
        ]
        return round_score(reduce(add, terms))

    def letter(self, grade: Column) -> Column:
        """Map a grade to its letter. Null and NaN (which Spark sorts highest) count as failing."""
        letter_expr = F.when(F.isnan(grade), self.failing_letter)
        for letter, min_grade in self.cutoffs:
            letter_expr = letter_expr.when(grade >= min_grade, letter)
        return letter_expr.otherwise(self.failing_letter)


# Default assessments: name, group, weight, max points, expected mean and stddev (both in points).
DEFAULT_SCHEME = Scheme(
    (
        Assessment("Hw1", "homework", 0.05, 50, 35, 9),
        Assessment("Hw2", "homework", 0.05, 100, 75, 15),
        Assessment("Hw3", "homework", 0.05, 40, 25, 7),
        Assessment("Hw4", "homework", 0.05, 60, 45, 10),
        Assessment("Hw5", "homework", 0.05, 50, 45, 5),
        Assessment("Exam1", "exams", 0.2, 100, 75, 20),
        Assessment("Exam2", "exams", 0.2, 50, 25, 8),
        Assessment("Exam3", "exams", 0.2, 60, 45, 9),
        Assessment("Exam4", "exams", 0.15, 50, 35, 10),
    )
)
