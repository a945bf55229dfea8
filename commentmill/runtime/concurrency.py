"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions in the caller's job group and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
