"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 6


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Call `action` for every name, under the caller's job group, and raise the first failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {name: pool.submit(wrap_target(action), name) for name in names}
    return {name: future.result() for name, future in futures.items()}
