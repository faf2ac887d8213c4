"""Submit independent Spark actions concurrently so that small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently under the caller's job group, and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write outlives the call.
    """

    def with_caller_context(action: Callable[[], Result]) -> Callable[[], Result]:
        decorator = inheritable_thread_target(spark)
        # With pinned thread mode disabled, PySpark returns its argument instead of a decorator.
        return action if decorator is spark else decorator(action)

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(with_caller_context(action)) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``action(name)`` concurrently for each distinct name, and return the results by name."""
    actions = {name: partial(action, name) for name in names}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))
