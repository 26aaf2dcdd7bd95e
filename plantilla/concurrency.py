"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run `actions` concurrently so that small tables do not leave the cluster idle.

    Results are returned in input order. If any action fails, the first exception in that order is
    raised after all actions finish, so no write is still in progress when the caller handles it.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
