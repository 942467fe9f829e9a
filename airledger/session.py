"""Session settings, shared scratch space and concurrent actions."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airledger import folders

# Required for correct results: all date arithmetic uses UTC, and duplicate keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    app_name: str = "airledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this package's jobs."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Micro-batches repeat the same plans, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the required settings, plus tuning defaults for options the user has not set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    tuning_defaults = {
        # Instrument text is highly compressible, so even a small shuffle block justifies its own task
        # when there are few cores. On a large cluster this rises to Spark's default of one megabyte.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            min(256 * cores, 2**20)
        ),
        # Archives have many small folders: list them with one task per core, not one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="airledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_shared_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path that executors will write to.

    On a cluster, a ``file:`` path would refer to each executor's local disk. It is only accepted if the
    shared folder is also a ``file:`` path, which indicates that the nodes mount a common file system.
    """
    path = folders.qualify_path_for_arrow(spark, path)
    if path.startswith("file:") and not _is_local(spark):
        if not folders.qualified(spark, get_shared_folder(spark)).startswith("file:"):
            raise ValueError(
                f"{path} is local to each executor. Name a folder that they share."
            )
    return path


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def resolve_output_folder(
    spark: SparkSession, target: str | None, job_name: str
) -> str:
    """Return ``target`` if given, otherwise a unique path under the shared folder."""
    return (
        target.rstrip("/")
        if target
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in the background during a ``with`` block, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    A failure is logged immediately but only raised once all actions finish, so it never interrupts another action.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        pending = futures
        while pending:
            done, pending = wait(pending, return_when=FIRST_EXCEPTION)
            for error in filter(
                None, (future.exception() for future in done if pending)
            ):
                logging.getLogger(__name__).error(
                    "An action has failed, while others go on.", exc_info=error
                )
    return [future.result() for future in futures]
