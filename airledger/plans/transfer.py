"""Track transfers from the stations' staging folders to the server, without modifying staged or remote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import split_path, relative_segments
from airledger.functions.times import reporting_interval, seconds_to_next_boundary
from airledger.session import resolve_output_folder
from airledger.sinks.tables import publish
from airledger.sources.files import read_server_listing, read_staging
from airledger.sources.tables import read_table

_IS_PENDING = "status in ('missing', 'size_mismatch')"


def reconcile(
    staged_files: DataFrame, remote_files: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each staged file with its remote path, latest remote size and transfer ``status``."""
    roots = stations.withColumns(
        {"here": split_path("staging_root"), "there": split_path("remote_root")}
    )
    latest_listings = remote_files.groupBy(
        F.array_join(split_path("remote_path"), "/").alias("remote_path")
    ).agg(F.max(F.struct("listed_at", "size_bytes")).alias("listing"))
    remote_path = F.array_join(
        F.concat("there", relative_segments(split_path("file_path"), F.col("here"))),
        "/",
    )
    return (
        staged_files.join(roots, "station_id", "left")
        .select(
            "station_id",
            "file_path",
            "staged_at",
            "size_bytes",
            remote_path.alias("remote_path"),
        )
        .join(latest_listings, "remote_path", "left")
        .selectExpr(
            "station_id",
            "file_path",
            "remote_path",
            "size_bytes as local_size",
            "listing.size_bytes as remote_size",
            """case when remote_path is null then 'unmapped'
                    when listing is null then 'missing'
                    when size_bytes = listing.size_bytes then 'done'
                    else 'size_mismatch' end as status""",
            "staged_at",
        )
    )


def _read_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(
        *(
            read_table(spark, data_dir, name)
            for name in ("staged_files", "remote_files", "stations")
        )
    )


def publish_action_lists(reconciled: DataFrame, target: str) -> DataFrame:
    """Publish the action lists to ``target/lists`` and return all listed files.

    The table is partitioned by ``action`` (``safe_to_remove``, ``to_send`` or ``to_check``) and
    ``status``, so size mismatches get their own partition, with both local and remote sizes.
    """
    action = f"case when status = 'done' then 'safe_to_remove' when {_IS_PENDING} then 'to_send' else 'to_check' end"
    published = publish(
        reconciled.withColumn("action", F.expr(action)),
        f"{target}/lists",
        ["action", "status"],
    )
    return published.drop("action", "staged_at")


def transfer_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile staged files with the server listing to find which can be removed and which must be sent."""
    return publish_action_lists(
        _read_and_reconcile(spark, data_dir),
        resolve_output_folder(spark, target, "transfer"),
    )


def transfer_reconcile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
    *,
    staging: str,
    server: str,
) -> DataFrame:
    """Reconcile the current contents of a staging folder and the server folder.

    For this job, a station's ``staging_root`` must include the URI scheme, as in ``hdfs://host/staging``.
    """
    listings = read_staging(spark, staging, station_id), read_server_listing(
        spark, server
    )
    reconciled = reconcile(*listings, read_table(spark, data_dir, "stations"))
    return publish_action_lists(
        reconciled, resolve_output_folder(spark, target, "transfer")
    )


def transfer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's backlog: file counts by status, pending bytes and the oldest pending file."""
    statuses = {
        "n_done": "done",
        "n_missing": "missing",
        "n_mismatch": "size_mismatch",
        "n_unmapped": "unmapped",
    }
    oldest_pending = F.expr(
        f"min(if({_IS_PENDING}, struct(staged_at, file_path), null))"
    )
    all_stations = read_table(spark, data_dir, "stations").select("station_id")
    return (
        _read_and_reconcile(spark, data_dir)
        .unionByName(all_stations, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') as {name}")
                for name, status in statuses.items()
            ),
            F.expr(
                f"coalesce(sum(if({_IS_PENDING}, local_size, null)), 0) as pending_bytes"
            ),
            oldest_pending["staged_at"].alias("oldest_pending_at"),
            oldest_pending["file_path"].alias("oldest_pending_path"),
        )
    )


def transfer_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and undelivered file count per station and scheduled transfer.

    A file is due at the first reporting interval boundary after it was staged.
    """
    wait_seconds = seconds_to_next_boundary(
        "staged_at", reporting_interval("reporting_minutes")
    )
    return (
        _read_and_reconcile(spark, data_dir)
        .join(
            read_table(spark, data_dir, "stations").select(
                "station_id", "reporting_minutes"
            ),
            "station_id",
            "left",
        )
        .groupBy(
            "station_id",
            F.timestamp_seconds(F.unix_seconds("staged_at") + wait_seconds).alias(
                "due_at"
            ),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.expr("coalesce(sum(local_size), 0) as total_bytes"),
            F.expr("count_if(status != 'done') as n_not_arrived"),
        )
    )


def _count_files_per_folder(paths: DataFrame) -> DataFrame:
    """Return every ancestor folder of a ``remote_path``, with its ``depth`` and recursive file count ``n_files``."""
    return (
        paths.select(split_path("remote_path").alias("path"))
        .filter("size(path) > 1")
        .groupBy(F.expr("slice(path, 1, size(path) - 1) as parent"))
        .count()
        .withColumn("depth", F.expr("explode(sequence(1, size(parent)))"))
        .groupBy(F.expr("array_join(slice(parent, 1, depth), '/') as folder"), "depth")
        .agg(F.sum("count").alias("n_files"))
    )


def remote_folders_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders to create on the server before the missing files can be sent."""
    required_folders = _count_files_per_folder(
        _read_and_reconcile(spark, data_dir).filter("status = 'missing'")
    )
    return required_folders.join(
        _count_files_per_folder(read_table(spark, data_dir, "remote_files")),
        ["folder", "depth"],
        "left_anti",
    )


JOBS = (
    transfer_reconcile,
    transfer_reconcile_files,
    transfer_backlog,
    transfer_timetable,
    remote_folders_missing,
)
