"""Helpers for running job steps in parallel or with failure isolation."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)
Result = TypeVar("Result")

MAX_PARALLEL_STEPS = 8


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]


def run_with_bisection(
    names: Sequence[str], operation: Callable[[Sequence[str]], Result]
) -> list[Result]:
    """Run ``operation`` on all named tables or batches, recursively retrying each half on failure.

    Returns the results of the successful calls. A failing item is logged and skipped, so it never
    blocks the others. ``operation`` must be idempotent.
    """
    if not names:
        return []
    try:
        return [operation(names)]
    except Exception as error:
        if len(names) == 1:
            log.error("%s failed: %s", names[0], error)
            return []
        log.warning(
            "%s to %s failed together; trying them in halves", names[0], names[-1]
        )
    halves = names[: len(names) // 2], names[len(names) // 2 :]
    return [result for half in halves for result in run_with_bisection(half, operation)]
