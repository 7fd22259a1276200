"""Spark session setup."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Joins rely on AQE to split skewed partitions, even when a later step could reuse the join's partitioning.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.app.name": "strataloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a per-session class loader, compiling generated code makes a remote call for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per expression makes building a plan about four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 21)}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master is not None:
        conf.setMaster(master)
    return enable_skew_handling(SparkSession.builder.config(conf=conf).getOrCreate())


def enable_skew_handling(spark: SparkSession) -> SparkSession:
    """Apply the skew join settings to a running session without overriding explicitly configured values."""
    return apply_default_settings(spark, SKEW_SETTINGS)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply ``settings`` to a running session without overriding explicitly configured values."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def limit_python_batches(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches sent to Python workers to 2 MiB, unless a size is already configured.

    Each Python operator in a task has its own worker, which holds several copies of a batch and retains that memory.
    """
    return apply_default_settings(spark, _ARROW_BATCH_SETTINGS)


@contextlib.contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
