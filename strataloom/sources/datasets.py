"""Readers for a data directory with one Parquet file or folder per table, named ``<table>.parquet``."""

import functools
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from strataloom.runtime import run_concurrently
from strataloom.session import enable_skew_handling


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` and enable skew handling on the session."""
    return enable_skew_handling(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Read tables from ``data_dir`` into a dict keyed by name, listing their files concurrently."""
    readers = [
        functools.partial(read_table, spark, data_dir, name) for name in table_names
    ]
    return dict(zip(table_names, run_concurrently(spark, *readers), strict=True))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` before expensive per-row work if it has too few partitions to use the cluster.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
