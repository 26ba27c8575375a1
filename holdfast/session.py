"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Recommended Spark configuration. Results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for gold's 80 columns would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A pipeline run generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tree training runs many short Python tasks, which start faster over Unix domain sockets than over TCP.
    "spark.python.unix.domain.socket.enabled": "true",
}


def start_session(app_name: str = "holdfast") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resource settings are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def run_concurrently[K, V](
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]], max_workers: int = 6
) -> dict[K, V]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and tags, so they are cancelled along with the caller's jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
