"""Ingest folders of raw files into the input tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import folders
from airledger.functions.paths import percent_decode
from airledger.functions.times import parse_timestamp
from airledger.session import cut_lineage
from airledger.sinks.files import (
    read_named_files,
    write_empty_files,
    write_parquet_files,
)
from airledger.sinks.tables import append, anti_join, read_table_or_empty
from airledger.sources import files
from airledger.sources.tables import SCHEMAS

# A log line's seq packs three values: the log's start time in epoch seconds, the log's index among those started
# in the same second, and the line number.
_SECONDS = 2**32
_LOGS_PER_SECOND = 2**6
_LINES_PER_LOG = 2**25
_LOG_START_KEY = ["station_id", "opened"]


def _landed_file_path(schema: StructType) -> Column:
    """Derive the name of the Parquet file that stores a raw file's rows in an archive table."""
    source_key = F.concat_ws(
        ":", *(name for name in ("station_id", "file_path") if name in schema.names)
    )
    return F.concat(F.sha1(source_key), F.lit(".parquet")).alias("file")


def _replace_changed_files(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write one Parquet file per raw file, overwriting it only if its rows changed, and return the new rows."""
    incoming = cut_lineage(rows.to(schema).select("*", _landed_file_path(schema)))
    existing = cut_lineage(read_named_files(incoming, path, incoming.schema))
    new_rows = cut_lineage(incoming.exceptAll(existing))
    changed_files = (
        new_rows.union(existing.exceptAll(incoming)).select("file").distinct()
    )
    write_parquet_files(incoming.join(changed_files, "file", "left_semi"), path, [])
    return new_rows.drop("file")


def _delete_missing_files(
    rows: DataFrame, path: str, schema: StructType, folder: str, station_id: int | None
) -> None:
    """Delete the landed rows of source files under ``folder`` that no longer appear in ``rows``."""
    spark = rows.sparkSession
    file_col = _landed_file_path(schema)
    existing = read_table_or_empty(spark, path, schema)
    root = F.lit(f"{folders.qualified(spark, folder)}/")
    if "station_id" not in schema.names:
        # Sensor files have no station and are landed under their percent-decoded paths.
        root = percent_decode(root)
    elif station_id is not None:
        existing = existing.filter(F.col("station_id") == station_id)
    files_in_scope = (
        existing.filter(F.concat("file_path", F.lit("/")).startswith(root))
        .select(file_col)
        .distinct()
    )
    write_empty_files(
        cut_lineage(
            files_in_scope.join(rows.select(file_col).distinct(), "file", "left_anti")
        ),
        path,
        schema,
    )


def _append_messages(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    dedup_key = ["station_id", "seq"]
    new_rows = cut_lineage(
        anti_join(
            rows.to(schema).dropDuplicates(dedup_key),
            read_table_or_empty(rows.sparkSession, path, schema),
            dedup_key,
        )
    )
    append(new_rows.hint("rebalance"), path)
    return new_rows


def _append_logs(lines: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append new log lines. Lines without a timestamp default to the first timestamp in their file."""
    lines = cut_lineage(
        lines.withColumn(
            "stamp", parse_timestamp(F.substring_index("line_text", ",", 1))
        )
    )
    logs = _resolve_log_identities(
        lines, read_table_or_empty(lines.sparkSession, path, schema)
    )
    in_bounds = (F.col("log_no") < _LOGS_PER_SECOND) & (
        F.col("line_no") < _LINES_PER_LOG
    )
    seq = (
        F.col("opened") * _LOGS_PER_SECOND + F.col("log_no")
    ) * _LINES_PER_LOG + F.col("line_no")
    overflow_error = F.raise_error(
        F.concat(
            F.lit("Too many lines, or logs of one second, to number "), "file_path"
        )
    )
    sequenced_lines = lines.join(logs, ["station_id", "file_path"]).select(
        "station_id",
        F.when(in_bounds, seq).otherwise(overflow_error).alias("seq"),
        F.coalesce("stamp", "opened_at").alias("received_at"),
        "line_text",
        F.lit(True).alias("to_logfile"),
    )
    return _append_messages(sequenced_lines, path, schema)


def _resolve_log_identities(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign a log identity to each file with new lines, based on its content rather than its name.

    A file continues a landed log if it has the same start second and begins with that log's lines. Any other file
    gets a new log number. Identical files are deduplicated.
    """
    first_timestamp = F.min_by("stamp", F.when(F.isnotnull("stamp"), F.col("line_no")))
    fallback_timestamp = F.timestamp_seconds(F.crc32(F.min_by("line_text", "line_no")))
    log_files = cut_lineage(
        lines.groupBy("station_id", "file_path")
        .agg(
            F.coalesce(first_timestamp, fallback_timestamp).alias("opened_at"),
            F.count("*").alias("n_lines"),
            F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest"),
        )
        .groupBy("station_id", "opened_at", "n_lines", "digest")
        .agg(F.min("file_path").alias("file_path"))
        .withColumn("opened", F.pmod(F.unix_seconds("opened_at"), F.lit(_SECONDS)))
    )
    existing_lines = existing.selectExpr(
        "station_id",
        f"seq div {_LINES_PER_LOG * _LOGS_PER_SECOND} as opened",
        f"seq div {_LINES_PER_LOG} % {_LOGS_PER_SECOND} as log_no",
        f"seq % {_LINES_PER_LOG} as line_no",
        "line_text as landed_text",
    )
    prefix_matches = (
        lines.join(log_files, ["station_id", "file_path"])
        .join(existing_lines, [*_LOG_START_KEY, "line_no"])
        .groupBy("file_path", "log_no")
        .agg(
            F.expr("every(startswith(line_text, landed_text)) as agrees"),
            F.count("*").alias("n_landed"),
        )
        .filter("agrees")
        .groupBy("file_path")
        .agg(F.max(F.struct("n_landed", "log_no")).alias("longest"))
        .select("file_path", "longest.*")
    )
    max_log_numbers = existing_lines.groupBy(*_LOG_START_KEY).agg(
        F.max("log_no").alias("highest")
    )
    is_first_match = (
        F.row_number().over(
            Window.partitionBy(*_LOG_START_KEY, "log_no").orderBy("file_path")
        )
        == 1
    )
    new_log_offset = F.count_if(F.isnull("log_no")).over(
        Window.partitionBy(*_LOG_START_KEY).orderBy("file_path")
    )
    return (
        log_files.join(prefix_matches, "file_path", "left")
        .filter("n_lines > coalesce(n_landed, 0)")
        .join(max_log_numbers, _LOG_START_KEY, "left")
        .withColumn("log_no", F.when(is_first_match, F.col("log_no")))
        .withColumn(
            "log_no",
            F.coalesce("log_no", F.coalesce("highest", F.lit(-1)) + new_log_offset),
        )
    )


def _write_snapshot(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    if folders.list_directory(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds an earlier listing; import into a new folder."
        )
    append(rows.to(schema).hint("rebalance"), path)
    return read_table_or_empty(rows.sparkSession, path, schema)


class RawSource(NamedTuple):
    """A source's ``read(spark, folder, station_id)`` and its ``land(rows, path, schema)``, which returns new rows."""

    read: Callable[[SparkSession, str, int | None], DataFrame]
    land: Callable[[DataFrame, str, StructType], DataFrame]


def _read_logs(spark: SparkSession, folder: str, station_id: int | None) -> DataFrame:
    return files.read_lines(spark, folder, r"\.log(\.[^/]*[0-9])?", station_id)


RAW_SOURCES = {
    "ae31_lines": RawSource(files.read_csv_lines, _replace_changed_files),
    "fidas_archive": RawSource(files.read_fidas_files, _replace_changed_files),
    "avo_archive": RawSource(
        lambda spark, folder, _: files.read_avo_files(spark, folder),
        _replace_changed_files,
    ),
    "avo_pulls": RawSource(files.read_pull_files, _append_messages),
    "log_lines": RawSource(_read_logs, _append_logs),
    "staged_files": RawSource(files.read_staging, _write_snapshot),
    "remote_files": RawSource(
        lambda spark, folder, _: files.read_server_listing(spark, folder),
        _write_snapshot,
    ),
}


def import_files(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    folder: str,
    station_id: int | None = None,
    withdraw_missing: bool = False,
) -> DataFrame:
    """Ingest the raw files under ``folder`` into an input table and return the new rows.

    Rows from modified archive files are replaced. Rows from emptied or deleted files are retained unless
    ``withdraw_missing`` is set; rows ingested from other folders are always retained.
    Logs and pulls are identified by content, so their files may grow, rotate or be renamed. The two transfer
    listings are snapshots and need a new ``data_dir`` for each import: a stale size could make a file that has
    grown look safe to delete.
    """
    if table not in RAW_SOURCES:
        raise ValueError(
            f"No files can be imported as {table!r}; choose one of {', '.join(RAW_SOURCES)}."
        )
    source = RAW_SOURCES[table]
    path = f"{data_dir}/{table}.parquet"
    if withdraw_missing and source.land is not _replace_changed_files:
        raise ValueError(
            f"{table} is no archive table, so nothing can be withdrawn from it."
        )
    folders.create(spark, path)
    rows = source.read(spark, folder, station_id)
    schema = StructType.fromDDL(SCHEMAS[table])
    if withdraw_missing:
        rows = cut_lineage(rows)
        _delete_missing_files(rows, path, schema, folder, station_id)
    return source.land(rows, path, schema)


JOBS = (import_files,)
