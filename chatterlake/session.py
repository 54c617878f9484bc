"""SparkSession configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Keep the last value of a duplicate key in nested JSON, matching the behavior for top-level keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Opening a file costs about as much as parsing 128 KB of chat. The default packs the largest files into one task.
    "spark.sql.files.openCostInBytes": "128k",
    # Cap Arrow batches by size, so Python workers receive a few megabytes at a time even when texts are long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
"""Settings that can be changed at runtime. No result depends on the session time zone."""

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("chatterlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply :data:`SQL_SETTINGS` to a session without overriding explicitly set values."""
    # Cap file listing parallelism at the shuffle partition count to avoid launching one task per folder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    for key, value in (SQL_SETTINGS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions in a thread pool, so small Spark jobs can use the cores that large ones leave idle.

    Waits for all actions to finish before raising the first exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
