"""Recursive file listings, computed on the executors and returned as a DataFrame."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.operators.columns import prevent_static_broadcast
from airledger.session import configure, cut_lineage

LISTING_SCHEMA = "path string, length bigint, modified_at timestamp"

LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Number of folder levels to traverse before each repartition. The last step has no depth limit.
_LEVELS_PER_STEP = (1, 2, None)
ENTRIES_PER_BATCH = 10_000
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"(?s)_temporary|\.spark-staging-.*|\..*\.(crc|part)"
)
_REVISION_PATH_PATTERN = r"(?s)\A(.*/revision=)(\d{1,9})/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the qualified ``path``, ``length`` and ``modified_at`` of every file under a folder.

    Unlike Spark's readers, this includes empty files and names that start with ``_`` or a dot. Only temporary and
    checksum files created by writers are skipped. If ``folder`` is a file, that file is listed.
    """
    configure(spark)
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    entries = spark.range(1, numPartitions=1).select(
        F.lit(folders.qualify_path_for_arrow(spark, folder)).alias("path"),
        F.lit(None).cast("bigint").alias("length"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    )
    for levels in _LEVELS_PER_STEP:
        entries = entries.mapInArrow(
            partial(_expand_folders, levels), from_arrow_schema(LISTING_ARROW_SCHEMA)
        )
        entries = prevent_static_broadcast(entries).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries


def extract_revision(path_col: str) -> Column:
    """Extract the number from the last ``revision=<number>`` folder in a path, or null if there is none."""
    return F.regexp_extract(path_col, _REVISION_PATH_PATTERN, 2).try_cast("int")


def strip_revision(path_col: str) -> Column:
    """Remove the revision number from a path, giving a key shared by all revisions of the file."""
    return F.regexp_replace(path_col, _REVISION_PATH_PATTERN, "$1/")


def keep_latest_revisions(listing: DataFrame) -> DataFrame:
    """Deduplicate files whose paths differ only in a ``revision=<number>`` folder, keeping the highest revision."""
    revision = extract_revision("path")
    if listing.where(
        F.col("path").contains("/revision=") & revision.isNotNull()
    ).isEmpty():
        return listing
    keyed = listing.withColumn("_file", strip_revision("path"))
    repartitioned = keyed.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "_file"
    )
    with_max_revision = repartitioned.withColumn(
        "_newest", F.max(revision).over(Window.partitionBy("_file"))
    )
    return cut_lineage(
        with_max_revision.where(
            revision.isNull() | (revision == F.col("_newest"))
        ).select(listing.columns)
    )


def folder_entries(file_system: fs.FileSystem, location: str) -> list[fs.FileInfo]:
    """List a folder's direct children from within a task, excluding writers' temporary and checksum files."""
    entries = file_system.get_file_info(fs.FileSelector(location, allow_not_found=True))
    return [
        entry
        for entry in entries
        if not _WRITER_ARTIFACT_PATTERN.fullmatch(entry.base_name)
    ]


def _expand_folders(
    levels: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each folder row (null ``length``) with the folder's contents."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(LISTING_ARROW_SCHEMA)
        folder_paths = batch["path"].filter(batch["length"].is_null()).to_pylist()
        descendants = (
            entry for path in folder_paths for entry in _list_entries(path, levels)
        )
        for entries in batched(descendants, ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*entries)), schema=LISTING_ARROW_SCHEMA)


def _list_entries(path: str, levels: int | None) -> Iterator[tuple]:
    file_system, location = folders.get_arrow_filesystem(path)

    def walk(entry: fs.FileInfo, path: str, levels: int | None) -> Iterator[tuple]:
        if entry.is_file:
            yield path, entry.size, entry.mtime_ns // 1000
        elif entry.type == fs.FileType.Directory and levels == 0:
            yield path, None, None
        elif entry.type == fs.FileType.Directory:
            for child in folder_entries(file_system, entry.path):
                yield from walk(
                    child, f"{path}/{child.base_name}", levels and levels - 1
                )

    return walk(file_system.get_file_info(location), path, levels)
