"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Many-to-one joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load writes one file per month, which is faster across parallel tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Loads are partitioned by month, and listing a few years of partitions is not worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Loads and iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `DEFAULT_SPARK_CONF` and any `conf_overrides`.

    Leave `master` unset under spark-submit, which supplies it.
    """
    builder = SparkSession.builder.appName("plantilla").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
