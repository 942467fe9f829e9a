"""Identify expired files in the output of an incremental folder compile.

File age is not sufficient: the latest version still references partitions from the very first run if they have not
changed since. Keeping only the latest version is not safe either, because a run that follows an interrupted one starts
from the previous version. Runs are therefore counted using the ``files`` table, which records each run's versions.
"""

from __future__ import annotations

import posixpath
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sinks.editions import TableSnapshot
from airledger.sinks.tables import list_committed_versions, empty, read_version_metadata
from airledger.sources.station_files import list_folder

_SCHEMA = "table_name string, version int, partition string, path string, length bigint"
_STORED_FILE_PATTERN = r"(?s)\A(([^/]+)/(?:written=)?v(\d+)(?:/(.+))?)/[^/]+\z"


def expired_files(spark: SparkSession, data_dir: str, keep_runs: int = 2) -> DataFrame:
    """List the output files of a folder compile that no retained or future run can reference.

    ``data_dir`` is the compile's target. ``keep_runs`` counts completed runs that made changes, and must cover
    the oldest version still in use by a reader such as ``compiled_changes``. Files from in-progress runs
    or other tables are never listed. This job does not delete anything.
    """
    if keep_runs < 1:
        raise ValueError("The last run has to be kept, as the next one builds on it.")
    retained_runs = list(
        islice(list_committed_versions(spark, f"{data_dir}/files"), keep_runs)
    )
    listing = list_folder(spark, data_dir)
    if not retained_runs:
        return empty(spark, _SCHEMA)
    oldest_versions = {
        name: version
        for name, version in read_version_metadata(spark, retained_runs[-1]).items()
        if name != "settings"
    }
    # A version only inherits partitions from the previous run, so later versions need no older files than these do.
    snapshots = {
        name: TableSnapshot.open(spark, f"{data_dir}/{name}", version)
        for name, version in oldest_versions.items()
    }
    referenced_folders = [
        f"{name}/{folder}"
        for name, snapshot in snapshots.items()
        for folder in snapshot.partitions.values()
    ]
    oldest_versions["files"] = posixpath.basename(retained_runs[-1])
    version_cutoffs = F.map_from_arrays(
        F.lit(list(oldest_versions)),
        F.lit([int(version[1:]) for version in oldest_versions.values()]),
    )

    relative_path = F.substr("path", F.lit(len(listing.folder) + 2))
    folder, table, version, partition = (
        F.regexp_extract(relative_path, _STORED_FILE_PATTERN, group)
        for group in range(1, 5)
    )
    file_metadata = listing.files.select(
        table.alias("table_name"),
        version.try_cast("int").alias("version"),
        F.nullif(partition, F.lit("")).alias("partition"),
        "path",
        "length",
        folder.alias("folder"),
    )
    return (
        file_metadata.filter(
            F.col("version") < F.try_element_at(version_cutoffs, "table_name")
        )
        .join(
            spark.createDataFrame(
                pa.table({"folder": pa.array(referenced_folders, pa.string())})
            ),
            "folder",
            "left_anti",
        )
        .drop("folder")
    )


JOBS = (expired_files,)
