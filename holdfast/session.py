"""SparkSession setup for the CLI, and helpers for the session settings that operators use to size their work."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def session_builder(app_name: str = "holdfast") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also works with any caller-provided session."""
    return (
        SparkSession.builder.appName(app_name)
        # Capturing the Python call site adds several JVM round trips per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def start_session(app_name: str) -> SparkSession:
    """Get or create the CLI session. In local mode, use one shuffle partition per core unless configured otherwise."""
    spark = session_builder(app_name).getOrCreate()
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default of 200 is meant for a cluster, and streaming queries keep a state store per partition.
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings that are not already set. Streams and caches keep the settings they started with."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def forced_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def coalesces_partitions(spark: SparkSession) -> bool:
    """Return whether AQE coalesces small shuffles to about one partition per core."""
    conf_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(name).lower() == "true" for name in conf_keys)


def buffers_shuffle(spark: SparkSession, n_partitions: int) -> bool:
    """Return whether map tasks buffer rows in memory before writing a shuffle with `n_partitions` partitions."""
    return n_partitions > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
