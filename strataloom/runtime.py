"""Fault-tolerant materialization of intermediate results and concurrent execution of independent steps."""

import atexit
import contextlib
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from strataloom.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEPS_BETWEEN_WRITES = 6
_MAX_CONCURRENT_STEPS = 8
_folder_lock = threading.Lock()
_cleanup_lock = threading.Lock()
_active_writes = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the full URI of this application's checkpoint directory, which holds its intermediate data.

    If none is configured, local sessions fall back to a temporary folder that is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every machine of the cluster can reach."
        )
    folder = tempfile.mkdtemp(prefix="strataloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, so later actions see the same rows without recomputing them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and register it as a temp view that is unaffected by later changes to its sources."""
    staged_df = materialize(df)
    staged_df.createOrReplaceTempView(name)
    return staged_df


def materialize_with_metric(
    df: DataFrame, metric: Column, step: int = 1
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` in the same pass.

    Loops pass their iteration number as ``step``. A checkpoint inherits the optimizer's size estimate, which each join
    multiplies until the arithmetic stalls planning. A Parquet round trip every few steps resets the estimate.
    """
    observation = Observation()
    observed_df = df.observe(observation, metric.alias("value"))
    if step % _STEPS_BETWEEN_WRITES:
        materialized_df = materialize(observed_df)
    else:
        folder = new_scratch_path(df.sparkSession, "iteration")
        observed_df.write.parquet(folder)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame, step: int = 1) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    return materialize_with_metric(df, count("*"), step)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default in the shared folder, and read it back.

    Unlike a checkpoint, the copy is compressed, has a known size and supports column pruning. Upstream shuffle files
    are cleaned up immediately, unless the session is explicitly configured otherwise.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def store_with_metric(
    df: DataFrame, metric: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Write ``df`` with :func:`store` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    stored_df = store(df.observe(observation, metric.alias("value")), folder)
    return stored_df, observation.get["value"]


def store_with_count(df: DataFrame, folder: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` with :func:`store` and count its rows in the same pass."""
    return store_with_metric(df, count("*"), folder)


@contextlib.contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder inside the shared folder and delete it recursively on exit."""
    with Folder(spark, new_scratch_path(spark, purpose)).temporary() as folder:
        yield folder.path


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, unless it is explicitly configured.

    Concurrent writes share the setting, so it is reference-counted: the first sets it and the last unsets it.
    """
    with _cleanup_lock:
        owns_setting = (
            _active_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_setting:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps concurrently and return their results. Errors are raised after all steps finish."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(_with_job_properties(spark, step)) for step in steps]
    return [future.result() for future in futures]


def _with_job_properties(
    spark: SparkSession, step: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap ``step`` so that its thread inherits the caller's active session, job group and scheduler pool."""

    def run_step() -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    return inheritable_thread_target(spark)(run_step)
