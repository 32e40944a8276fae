"""Runs independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def run(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order.

    Each action inherits the caller's job group and scratch scope.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[_Item], _Result],
    items: Iterable[_Item],
    at_once: int | None = None,
) -> list[_Result]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    return run(spark, *[partial(action, item) for item in items], at_once=at_once)
