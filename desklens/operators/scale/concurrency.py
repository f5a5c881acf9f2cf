"""Run independent Spark jobs concurrently to improve core utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = _MAX_CONCURRENT_JOBS
) -> list:
    """Run ``jobs`` concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(min(at_once, _MAX_CONCURRENT_JOBS)) as pool:
        thread_targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    at_once: int = _MAX_CONCURRENT_JOBS,
) -> dict:
    """Return ``{item: func(item)}``, evaluated with :func:`run_concurrently`."""
    items = list(items)
    jobs = (partial(func, item) for item in items)
    return dict(zip(items, run_concurrently(spark, *jobs, at_once=at_once)))
