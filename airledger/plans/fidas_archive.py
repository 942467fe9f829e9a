"""Compile, validate and upsert the Fidas particle counter's archive of minute values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import folders
from airledger.functions.times import month_key
from airledger.instruments import fidas
from airledger.operators.columns import compute_once, union_by_name
from airledger.plans.fidas_records import read_checked_frames
from airledger.plans.intake import SourceFormat, sync_from_listing
from airledger.session import cut_lineage, resolve_output_folder, run_concurrently
from airledger.sinks.minute_files import merge_into_hours
from airledger.sinks.tables import (
    publish_by_month,
    publish_validation_errors,
    read_published,
)
from airledger.sources.files import PARQUET, read_fidas_files
from airledger.sources.station_files import list_folder
from airledger.sources.tables import read_for_parsing, read_table

_FILE_KEY = ["station_id", "file_path"]


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed minute rows from the ``fidas_archive`` table."""
    return read_for_parsing(spark, data_dir, "fidas_archive")


def filter_valid_rows(archive: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows with a timestamp and at least one value, and normalise their ``cells``."""
    timestamped = archive.filter("dtm is not null").withColumnRenamed("cells", "_raw")
    canonical = compute_once(timestamped, cells=fidas.content("_raw"))
    return canonical.filter("size(cells) > 0").select(
        *extra_cols, "station_id", "dtm", "cells"
    )


def compiled(archive: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring source file, cell order and empty cells. Conflicting rows for a timestamp are kept."""
    return filter_valid_rows(archive).distinct()


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per cell, with ``code`` and ``val`` columns."""
    return df.select(
        *(name for name in df.columns if name != "cells"), F.inline("cells")
    )


def extract_field_values(archive: DataFrame, code: str) -> DataFrame:
    """Return ``station_id``, ``dtm`` and ``val`` for one field code of the :func:`compiled` rows.

    Rows are deduplicated on a content hash to avoid shuffling the other cells.
    """
    valid_rows = filter_valid_rows(archive.filter(F.array_contains("cells.code", code)))
    # Adding zero normalises -0.0 to 0.0 before hashing.
    content = F.transform(
        "cells", lambda cell: F.struct(cell["code"], cell["val"] + 0.0)
    )
    digest = F.struct(F.xxhash64(content), F.xxhash64(F.lit(1), content)).alias(
        "digest"
    )
    value = F.get(F.filter("cells", lambda cell: cell["code"] == code), 0)["val"].alias(
        "val"
    )
    return (
        valid_rows.select("station_id", "dtm", value, digest)
        .distinct()
        .filter("val is not null")
        .drop("digest")
    )


def store_compiled(
    archive: DataFrame, target: str, incremental: bool = False
) -> DataFrame:
    """Store the rows as ``target/compiled``, and those without a time as ``target/without_time``."""
    null_dtm_rows = archive.filter("dtm is null").distinct()
    loaded_files = archive.select(_FILE_KEY) if incremental else None
    published, _ = run_concurrently(
        archive.sparkSession,
        lambda: publish_by_month(
            compiled(archive),
            f"{target}/compiled",
            ["station_id"],
            incremental=incremental,
        ),
        lambda: publish_validation_errors(
            null_dtm_rows, f"{target}/without_time", loaded_files
        ),
    )
    return published


def fidas_compile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
    incremental: bool = True,
    since: str | None = None,
) -> DataFrame:
    """Compile and deduplicate the minute files found recursively under ``data_dir``. Their schemas may differ.

    Unreadable files are recorded in ``target/unreadable`` and do not fail the job.
    Date folders that end before the ``since`` date are assumed unchanged and are not listed.
    """

    def read_files(files: DataFrame) -> DataFrame:
        cells = F.when(F.isnull("dtm"), F.col("cells")).otherwise(fidas.content())
        return read_fidas_files(spark, files, station_id).withColumn("cells", cells)

    def select_valid_rows(archive: DataFrame) -> DataFrame:
        valid_rows = archive.filter("dtm is not null and size(cells) > 0")
        return valid_rows.select(
            *_FILE_KEY, "dtm", "cells", month_key("dtm").alias("month")
        )

    reject_filters = {
        "without_time": lambda archive: archive.filter("readable and dtm is null")
        .drop("readable")
        .distinct(),
        "unreadable": lambda archive: archive.filter("not readable").select(_FILE_KEY),
    }
    listing = list_folder(spark, data_dir, since)
    target = resolve_output_folder(spark, target, "fidas")
    snapshot = sync_from_listing(
        listing,
        SourceFormat(
            PARQUET, read_files, select_valid_rows, reject_filters, station_id
        ),
        target,
        incremental,
    )
    return explode_cells(read_published(spark, snapshot.path).drop("month"))


def fidas_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Compile the landed minute rows into one deduplicated dataset."""
    target = resolve_output_folder(spark, target, "fidas")
    return explode_cells(
        store_compiled(read_archive_rows(spark, data_dir), target, incremental)
    )


def fidas_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, column counts and time range of each archived file."""
    archive = read_table(spark, data_dir, "fidas_archive")
    row_stats = archive.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("dtm")).alias("n_without_time"),
        F.min("dtm").alias("first_dtm"),
        F.max("dtm").alias("last_dtm"),
    )
    column_stats = (
        explode_cells(archive)
        .filter("code is not null")
        .groupBy(*_FILE_KEY, "code")
        .agg(F.count("val").alias("n_values"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("*").alias("n_codes"),
            F.expr("count_if(n_values = 0) as n_empty_codes"),
        )
    )
    return (
        row_stats.join(column_stats, _FILE_KEY, "left")
        .fillna(0, ["n_codes", "n_empty_codes"])
        .select(
            *_FILE_KEY,
            "n_rows",
            "n_codes",
            "n_empty_codes",
            "n_without_time",
            "first_dtm",
            "last_dtm",
        )
    )


def fidas_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's added and missing field codes, using the station's earliest file as the baseline."""
    file_schemas = cut_lineage(
        read_table(spark, data_dir, "fidas_archive")
        .groupBy(*_FILE_KEY, F.col("cells.code").alias("codes"))
        .agg(F.min("dtm").alias("dtm"))
        .withColumn("code", F.explode_outer("codes"))
        .groupBy(*_FILE_KEY)
        .agg(F.min("dtm").alias("first_dtm"), F.collect_set("code").alias("codes"))
    )
    baseline_expr = "min_by(struct(file_path, codes), struct(first_dtm is null, first_dtm, file_path))"
    baselines = file_schemas.groupBy("station_id").agg(
        F.expr(baseline_expr).alias("baseline")
    )
    diff_expr = "map('added', array_except(codes, baseline.codes), 'missing', array_except(baseline.codes, codes))"
    return (
        file_schemas.join(baselines, "station_id", "left")
        .selectExpr(
            *_FILE_KEY,
            "baseline.file_path as baseline_path",
            f"explode({diff_expr}) as (difference, changed)",
        )
        .select(
            *_FILE_KEY,
            F.explode("changed").alias("code"),
            "baseline_path",
            "difference",
        )
    )


def read_hourly_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive of hourly files through :func:`filter_valid_rows`, creating the folder if it is missing."""
    folders.create(spark, folder)
    return filter_valid_rows(read_fidas_files(spark, folder))


def build_minute_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the datagrams into per-minute medians in the archive's schema."""
    minutes = fidas.aggregate_by_minute(
        fidas.well_formed(read_checked_frames(spark, data_dir))
    )
    return minutes.select("station_id", F.col("minute_start").alias("dtm"), "cells")


def bootstrap_archive(archive: DataFrame, target: str) -> DataFrame:
    """Merge historical rows into ``target/archive`` and return the station and timestamp of every stored row."""
    merge_into_hours(filter_valid_rows(archive), f"{target}/archive")
    return cut_lineage(
        read_hourly_archive(archive.sparkSession, f"{target}/archive").select(
            "station_id", "dtm"
        )
    )


def merge_and_stage(incoming: DataFrame, target: str) -> None:
    """Merge new rows into ``target/archive`` and copy the changed hourly files to ``target/staging``."""
    merge_into_hours(incoming, f"{target}/archive", staging=f"{target}/staging")


def summarise_merge(existing: DataFrame, incoming: DataFrame, target: str) -> DataFrame:
    """Count pre-merge, incoming and post-merge rows and distinct stored codes per station and hour."""
    hour_key = ["station_id", F.date_trunc("hour", "dtm").alias("hour_start")]
    merged = (
        read_hourly_archive(existing.sparkSession, f"{target}/archive")
        .groupBy(*hour_key, F.col("cells.code").alias("codes"))
        .count()
        .select("*", F.posexplode("codes").alias("position", "code"))
        .withColumn("n_after", F.expr("if(position = 0, count, 0)"))
    )
    partial_counts = [
        existing.select(*hour_key, F.lit(1).alias("n_before")),
        incoming.select(*hour_key, F.lit(1).alias("n_new")),
        merged,
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("station_id", "hour_start")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) as {name}")
                for name in ("n_before", "n_new", "n_after")
            ),
            F.count_distinct("code").alias("n_codes"),
        )
    )


def fidas_archive_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the datagrams' per-minute medians into the hourly archive. The job is idempotent."""
    target = resolve_output_folder(spark, target, "fidas")
    existing, incoming = run_concurrently(
        spark,
        lambda: bootstrap_archive(read_archive_rows(spark, data_dir), target),
        lambda: cut_lineage(build_minute_archive_rows(spark, data_dir)),
    )
    merge_and_stage(incoming, target)
    return summarise_merge(existing, incoming, target)


JOBS = (
    fidas_compile_files,
    fidas_compile,
    fidas_file_shapes,
    fidas_schema_drift,
    fidas_archive_upsert,
)
