"""Replay the Fidas particle counter's archived datagrams."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import is_in_station_folder
from airledger.instruments import fidas
from airledger.instruments.fidas_files import to_file_layout
from airledger.operators.frames import reassemble
from airledger.session import cut_lineage, resolve_output_folder, resolve_shared_path
from airledger.sinks.files import for_each_file, to_parquet_bytes, write_in_task
from airledger.sinks.tables import new_version, publish
from airledger.sources.tables import read_table


def read_checked_frames(
    spark: SparkSession, data_dir: str, tails: bool = False
) -> DataFrame:
    """Reassemble the landed datagrams into frames and set ``reason`` on invalid ones.

    If ``tails`` is set, incomplete trailing frames are included.
    """
    return fidas.validate_frames(
        reassemble(read_table(spark, data_dir, "fidas_datagrams"), tails=tails)
    )


def fidas_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the datagrams and parse every record into one row per field."""
    frames = fidas.well_formed(read_checked_frames(spark, data_dir))
    records = frames.withColumns(
        {"record_id": fidas.record_id(), "checksum": fidas.extract_checksum()}
    )
    return fidas.explode_field_values(records).select(
        "station_id", "seq", "frame_no", "code", "dtm", "record_id", "checksum", "val"
    )


def fidas_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return malformed frames and each station's incomplete trailing frame."""
    rejected = (
        read_checked_frames(spark, data_dir, tails=True)
        .filter("reason is not null and frame_text != ''")
        .select("station_id", "seq", "frame_no", "reason", "frame_text")
    )
    return publish(
        rejected, f"{resolve_output_folder(spark, target, 'fidas')}/quarantine"
    )


def fidas_checksum_audit(
    spark: SparkSession, data_dir: str, rule: str = "crc32"
) -> DataFrame:
    """Return well-formed records that fail the checksum ``rule``, which indicates corruption in transit."""
    return (
        fidas.well_formed(read_checked_frames(spark, data_dir))
        .select(
            "station_id",
            "seq",
            "frame_no",
            "dtm",
            fidas.record_id().alias("record_id"),
            fidas.extract_checksum().alias("checksum"),
            fidas.expected_checksum(rule=rule).alias("expected_checksum"),
            "frame_text",
        )
        .filter("unhex(checksum) != unhex(expected_checksum)")
    )


def publish_wide_minutes(minutes: DataFrame, path: str) -> None:
    """Publish the output of :func:`fidas.aggregate_by_minute` as one wide Parquet file per station and day.

    Each file only has columns for the codes it contains. Schemas are merged on read, with nulls for absent codes.
    """
    daily_file_path = is_in_station_folder(
        F.date_format("minute_start", "'fidas-'yyyyMMdd'.parquet'")
    )
    rows = minutes.select(
        daily_file_path.alias("file"), F.col("minute_start").alias("dtm"), "cells"
    )
    with new_version(minutes.sparkSession, path) as version_dir:
        root = resolve_shared_path(minutes.sparkSession, version_dir)

        def write_file(file_path: str, batches: Iterable[pa.RecordBatch]) -> None:
            write_in_task(
                root,
                file_path,
                to_parquet_bytes(
                    to_file_layout(pa.Table.from_batches(batches), mergeable=True)
                ),
            )

        for_each_file(rows, ["dtm"], write_file)


def fidas_minute_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the wide minute table from the datagrams and return its main fields."""
    minutes = cut_lineage(
        fidas.aggregate_by_minute(
            fidas.well_formed(read_checked_frames(spark, data_dir))
        )
    )
    publish_wide_minutes(
        minutes, f"{resolve_output_folder(spark, target, 'fidas')}/minutes"
    )
    return minutes.withColumn("medians", F.map_from_entries("cells")).selectExpr(
        "station_id",
        "minute_start",
        "n_records",
        "bigint(size(cells)) as n_codes",
        *(
            f"try_element_at(medians, '{code}') as {name}"
            for name, code in fidas.MAIN_FIELDS.items()
        ),
    )


JOBS = (
    fidas_record_values,
    fidas_quarantine,
    fidas_checksum_audit,
    fidas_minute_backfill,
)
