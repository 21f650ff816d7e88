"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


@contextmanager
def started_together(
    spark: SparkSession, *actions: Callable[[], Result]
) -> Iterator[list[Future[Result]]]:
    """Submit actions concurrently and yield their futures, so straggler tasks don't leave the cluster idle.

    Waits for all actions on exit. Their jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently and return their results.

    If any fail, the first error in argument order is raised after all actions have finished.
    """
    with started_together(spark, *actions) as futures:
        return [future.result() for future in futures]
