"""Spark session for running jobs from the command line, tests or a notebook."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # A build compiles several hundred classes, which would thrash the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the call site of each column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session needs no artifact isolation, and generated code compiles faster without it.
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_SPARK_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
    # By default, every sort and aggregate allocates tens of megabytes up front, regardless of input size.
    "spark.buffer.pageSize": "2m",
}


def get_spark_session(
    local_cores: int | None = None, memory: str = "8g"
) -> SparkSession:
    """Get or create a session on the cluster, or in local mode when `local_cores` is given.

    No job depends on a particular time zone, ANSI mode or other session setting, so an existing
    session can be reused.
    """
    builder = SparkSession.builder.appName("starmill").config(map=_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", memory)
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_SPARK_CONF)
        )
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
