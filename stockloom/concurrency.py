"""Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(spark: SparkSession, func: Callable, inputs: Sequence) -> list:
    """Apply ``func`` to each input concurrently, in the caller's job group.

    All calls finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(inputs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in inputs
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)


class FailFastRunner:
    """Runs steps from any thread and skips all subsequent steps once one fails."""

    def __init__(self) -> None:
        self._blown = False

    def run(self, step: Callable[[], None]) -> None:
        if self._blown:
            return
        try:
            step()
        except BaseException:
            self._blown = True
            raise
