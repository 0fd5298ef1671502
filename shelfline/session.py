"""SparkSession setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# None of these settings affect query results.
SETTINGS = {
    # Split skewed join partitions, and prefer a shuffled hash join to a sort-merge join when runtime sizes allow.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reduce planning and codegen overhead. The jobs add no JARs, so artifact isolation is unnecessary.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Without `master`, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName("shelfline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_parallel_and_wait(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Run the jobs concurrently in the caller's job group and context, and wait for all of them to finish."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }


def run_parallel_or_raise(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the jobs concurrently and return their results. If any fails, raise its error after all have finished."""
    if len(jobs) == 1:
        return {name: job() for name, job in jobs.items()}
    return {
        name: future.result()
        for name, future in run_parallel_and_wait(spark, jobs).items()
    }
