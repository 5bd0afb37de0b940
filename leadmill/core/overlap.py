"""Run a small Spark job concurrently with another, so that the cluster is not idle while it is planned and run."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[Future]:
    """Run `work` in a background thread and yield its future. Waits for it on exit, even after an exception.

    Its Spark jobs inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(work))
