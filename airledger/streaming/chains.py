"""End-to-end pipelines from the feeds to compiled data and the report. Each run processes all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger import folders
from airledger.plans.fidas_archive import fidas_compile_files
from airledger.plans.report import hourly_report_files
from airledger.plans.staged import aurora_compile_files
from airledger.session import resolve_output_folder, run_concurrently
from airledger.sinks.files import copy_changed_files
from airledger.streaming import aurora, avo, fidas, lines
from airledger.streaming.batches import Pace
from airledger.streaming.staging import FINISHED


def feed_to_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incoming: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the AE31 and AVO feeds, deliver their staged files, and build the hourly report.

    Staged files are copied under ``incoming`` (``target/incoming`` by default). The report covers both the new files
    and any that were already there.
    """
    target, trigger = resolve_output_folder(spark, target, "feed-to-report"), Pace(
        files_per_batch=files_per_batch
    )
    incoming = incoming or f"{target}/incoming"
    folders.create(spark, incoming)

    def ingest_and_deliver_ae31() -> None:
        lines.AE31.acquire(
            trigger.feed(spark, data_dir, "serial_lines"),
            f"{target}/acquired/ae31",
            trigger,
        )
        copy_changed_files(
            spark, f"{target}/acquired/ae31/staging", f"{incoming}/delivered/ae31"
        )

    def ingest_and_deliver_avo() -> None:
        avo.acquire(
            trigger.feed(spark, data_dir, "avo_pulls"),
            f"{target}/acquired/avo",
            trigger,
        )
        copy_changed_files(
            spark, f"{target}/acquired/avo/staging", f"{incoming}/delivered/avo"
        )

    run_concurrently(spark, ingest_and_deliver_ae31, ingest_and_deliver_avo)
    return hourly_report_files(spark, data_dir, target, folder=incoming)


def fidas_feed_to_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    archive: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Fidas datagrams into hourly files in ``archive``, then compile both new and existing files."""
    target = resolve_output_folder(spark, target, "fidas-feed")
    trigger = Pace(files_per_batch=files_per_batch)
    archive = archive or f"{target}/archive"
    folders.create(spark, archive)
    fidas.acquire(
        trigger.feed(spark, data_dir, "fidas_datagrams"), target, trigger, archive
    )
    return fidas_compile_files(spark, archive, target)


def aurora_feed_to_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stage the nephelometer's hourly files as they complete, and compile the latest revision of each.

    A mean corrected by late readings replaces the previously staged one. Hours that are still open are excluded.
    """
    target = resolve_output_folder(spark, target, "aurora-feed")
    trigger = Pace(files_per_batch=files_per_batch)
    folders.create(spark, f"{target}/acquired/staging")
    aurora.acquire(
        trigger.feed(spark, data_dir, "serial_lines"),
        f"{target}/acquired",
        trigger,
        staging=FINISHED,
    )
    return aurora_compile_files(spark, f"{target}/acquired/staging", target)


JOBS = (feed_to_report, fidas_feed_to_compile, aurora_feed_to_compile)
