"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One session per application, so its threads can share class loaders and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording call sites and long plan descriptions slows down jobs that consist of many short queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.log.level": "WARN",
}


def start_session(app_name: str = "gatewind") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and shuffle partitions come from `spark-submit`.

    The lakehouse jobs do not modify the session config and produce the same results in any session time zone.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()


def in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so one can use the cores left idle by another's last tasks.

    Returns the results in submission order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
