"""Ingest zipped hourly files incrementally as they arrive on the server.

A redelivered zip, or a later revision of it, replaces the rows previously loaded from that zip. Two tables support this:
``holders`` stores each row once per source zip, and ``reach`` indexes every day that each zip has ever covered. This
coverage index is written first and never shrinks, so a retried micro-batch finds everything its first attempt stored.

``quarantine`` is kept in sync. It lists the rejected lines of the current revisions, and each unreadable zip until a
readable one with the same or a later revision arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.numbers import finite_or_null
from airledger.operators.columns import union_by_name
from airledger.plans.staged import find_rejected_rows, parse_valid_rows
from airledger.session import cut_lineage, resolve_output_folder, run_concurrently
from airledger.sinks.files import (
    merge_parquet_files,
    read_named_files,
    replace_parquet_files,
)
from airledger.sinks.journal import AppendOnlyTable
from airledger.sources.files import ZIP, to_staged_files, find_files
from airledger.sources.listing import extract_revision, strip_revision
from airledger.sources.station_files import watch_station_files
from airledger.sources.zips import unzip
from airledger.streaming.batches import AVAILABLE_NOW, Pace

PRIMARY_MEASURES = {"ozone": "o3", "aurora": "ssp2"}

_REVISION_KEY = ["file", "zip", "revision"]
_COVERAGE_SCHEMA = "file string, zip string, revision int, instrument string, station_id bigint, dtm timestamp"


def _get_instrument_table(target: str, instrument: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{target}/{instrument}", time="dtm")


def ingest(
    zip_files: DataFrame,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    station_id: int | None = None,
) -> None:
    """Load deduplicated rows from a streaming listing of zips into ``target/ozone`` and ``target/aurora``.

    A zip is read when it is first listed and whenever it is rewritten. ``target/arrivals`` tracks the files seen,
    partitioned by station and modification date, so a micro-batch is compared only against its own dates.
    """
    arrivals_table = AppendOnlyTable(f"{target}/arrivals", time="modified_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A listing is a point-in-time snapshot, so recomputing a lost partition could return different files.
        with arrivals_table.first_seen(cut_lineage(batch), batch_id) as new_files:
            if not new_files.isEmpty():
                _ingest_zip_batch(new_files, target, station_id)

    pace.follow(zip_files, process_batch, target, parses=False)


def _ingest_zip_batch(
    zip_files: DataFrame, target: str, station_id: int | None
) -> None:
    spark = zip_files.sparkSession
    coverage_path = f"{target}/reach"
    repartitioned = zip_files.repartition(spark.sparkContext.defaultParallelism, "path")
    # Files can change, so materialize their contents to build all tables from a single read.
    members = _with_revision_key(
        cut_lineage(unzip(to_staged_files(repartitioned, station_id), from_paths=True))
    )
    readable_members = members.filter("readable")
    incoming_revisions = readable_members.select(_REVISION_KEY).distinct()
    stored_coverage = read_named_files(
        members, coverage_path, StructType.fromDDL(_COVERAGE_SCHEMA)
    )
    matched_coverage = cut_lineage(stored_coverage.join(members, "zip", "left_semi"))
    latest_revisions = (
        union_by_name([incoming_revisions, matched_coverage])
        .groupBy("zip")
        .agg(F.max("revision").alias("revision"))
    )
    current_members = readable_members.join(
        latest_revisions, ["zip", "revision"], "left_semi"
    )
    rows_by_instrument = {
        name: cut_lineage(
            parse_valid_rows(current_members, name, *_REVISION_KEY).distinct()
        )
        for name in PRIMARY_MEASURES
    }

    day = F.date_trunc("day", "dtm").alias("dtm")
    coverage_dfs = [
        df.select(*_REVISION_KEY, F.lit(name).alias("instrument"), "station_id", day)
        for name, df in rows_by_instrument.items()
    ]
    merge_parquet_files(
        union_by_name([incoming_revisions, *coverage_dfs]).distinct(),
        coverage_path,
        ["zip"],
    )
    replaced = cut_lineage(matched_coverage.join(current_members, "zip", "left_semi"))
    merge_tasks = [
        partial(_merge_daily_partitions, df, replaced, target, name)
        for name, df in rows_by_instrument.items()
    ]
    run_concurrently(
        spark,
        *merge_tasks,
        partial(_update_quarantine, members, latest_revisions, f"{target}/quarantine"),
    )


def _update_quarantine(members: DataFrame, newest: DataFrame, folder: str) -> None:
    """Replace the quarantine records of the given zips, and drop records from revisions older than ``newest``."""
    rejected_rows = find_rejected_rows(members.drop(*_REVISION_KEY), PRIMARY_MEASURES)
    stored_rows = cut_lineage(
        read_named_files(
            members, folder, rejected_rows.withColumn("file", F.lit("")).schema
        )
    )
    retained_rows = stored_rows.drop("file").join(
        members.select("file_path"), "file_path", "left_anti"
    )
    current_rows = (
        _with_revision_key(retained_rows.unionByName(rejected_rows))
        .join(newest.withColumnRenamed("revision", "newest"), "zip", "left")
        .filter("newest is null or revision >= newest")
        .select("file", *rejected_rows.columns)
    )
    replace_parquet_files(
        cut_lineage(current_rows),
        stored_rows,
        folder,
        ["file_path", "member_no", "line_no"],
    )


def _with_revision_key(members: DataFrame) -> DataFrame:
    """Add the ``_REVISION_KEY`` columns. Zips whose names differ only in their last four digits share a ``file``."""
    base_path = strip_revision("file_path")
    file_name = F.concat(
        F.sha1(F.regexp_replace(base_path, r"\d{0,4}\.\w+\z", "")), F.lit(".parquet")
    )
    return members.withColumns(
        {
            "file": file_name,
            "zip": F.sha1(base_path),
            "revision": F.zeroifnull(extract_revision("file_path")),
        }
    )


def _merge_daily_partitions(
    rows: DataFrame, replaced: DataFrame, target: str, instrument: str
) -> None:
    """Replace the stored rows of the ``replaced`` zips with ``rows``, rewriting the daily partitions that either covers."""
    rows = rows.drop("file", "revision")
    provenance_table = _get_instrument_table(f"{target}/holders", instrument)
    previous_coverage = replaced.filter(F.col("instrument") == instrument).select(
        "zip", "station_id", "dtm"
    )
    stored_rows = provenance_table.read(
        rows.sparkSession,
        rows.schema.toDDL(),
        periods_of=union_by_name([rows, previous_coverage]),
    )
    merged_rows = cut_lineage(
        stored_rows.join(
            previous_coverage.select("zip"), "zip", "left_anti"
        ).unionByName(rows)
    )
    provenance_table.replace(merged_rows, previous_coverage)
    _get_instrument_table(target, instrument).replace(
        merged_rows.drop("zip").distinct(), previous_coverage
    )


def summarize_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count, time range and mean of the primary measure per station, instrument and day."""
    instrument_dfs = [
        _get_instrument_table(target, instrument)
        .read(spark, f"station_id bigint, dtm timestamp, {measure} double")
        .select(
            "station_id",
            F.lit(instrument).alias("instrument"),
            "dtm",
            finite_or_null(measure).alias("val"),
        )
        for instrument, measure in PRIMARY_MEASURES.items()
    ]
    return (
        union_by_name(instrument_dfs)
        .groupBy("station_id", "instrument", F.to_date("dtm").alias("obs_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("dtm").alias("first_dtm"),
            F.max("dtm").alias("last_dtm"),
            F.avg("val").alias("mean_value"),
        )
    )


def stream_zip_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    station_id: int | None = None,
    recent_days: int = 2,
    sweep_minutes: float = 360,
) -> DataFrame:
    """Watch ``data_dir`` and ingest each arriving zip into the ozone and nephelometer tables.

    Dated folders older than ``recent_days`` are listed only at startup and then every ``sweep_minutes``.
    A corrected zip replaces its earlier rows once it is readable. Deleting zips from the folder does not delete rows.
    """
    target = resolve_output_folder(spark, target, "zip-ingest")
    files = watch_station_files(spark, data_dir, recent_days, sweep_minutes)
    ingest(find_files(spark, files, ZIP), target, pace, station_id)
    return summarize_by_day(spark, target)


JOBS = (stream_zip_ingest,)
