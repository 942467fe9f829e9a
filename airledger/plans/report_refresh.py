"""Incrementally refresh the stored hourly report as files arrive.

Under the target, ``ae31`` and ``avo`` store every compiled row ever ingested, deduplicated. ``files`` records the
versions of each file, and ``origins`` maps versions to rows. A row is active while the latest version of any file
contains it. The latest version of a withdrawn file is null. All four tables are append-only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import partitioned_parquet_path
from airledger.functions.times import right_closed_hour
from airledger.instruments import ae31
from airledger.plans import avo_archive, report
from airledger.session import (
    cached,
    cut_lineage,
    resolve_output_folder,
    run_concurrently,
)
from airledger.sinks.files import write_empty_files, write_period_files
from airledger.sinks.tables import (
    append,
    append_new,
    anti_join,
    read_table_or_empty,
    touched_partitions,
)
from airledger.sources.tables import read_for_parsing, read_table

_UNIT = ["station_id", "month"]
_FILE = ["source", "file"]
_FILES_SCHEMA = (
    "source string, file string, revision int, version bigint, months array<date>"
)
_LINEAGE_SCHEMA = "version bigint, row_id bigint, station_id bigint, month date"


def refresh_report(
    lines: DataFrame,
    sensor_archive: DataFrame,
    stations: DataFrame,
    target: str,
    withdraw_missing: bool = False,
) -> None:
    """Ingest a batch of complete files and rewrite the affected station-months of the report.

    A file redelivered with different content replaces its previous version. Files absent from the batch are retained
    unless ``withdraw_missing`` is set, in which case the batch must be the full archive.

    Every step is idempotent, and files are only marked as ingested at the very end,
    so an interrupted refresh can simply be rerun.
    """
    spark = stations.sparkSession
    ae31_key = F.concat_ws(":", "station_id", "file_path")
    avo_key = F.col("file_path")
    incoming_files = _compute_file_versions(lines, "ae31", ae31_key).union(
        _compute_file_versions(sensor_archive, "avo", avo_key)
    )
    latest_revision = F.max(F.struct("revision", "version", "months")).alias("last")
    known_files = (
        read_table_or_empty(spark, f"{target}/files", _FILES_SCHEMA)
        .groupBy(_FILE)
        .agg(latest_revision)
    )
    joined_files = incoming_files.join(
        known_files, _FILE, "full" if withdraw_missing else "left"
    )
    changed_files = cut_lineage(joined_files.filter("not (version <=> last.version)"))
    if changed_files.isEmpty():
        return

    def filter_to_changed_files(
        rows: DataFrame, source: str, file_key: Column
    ) -> DataFrame:
        return rows.join(
            changed_files.filter(F.col("source") == source).select("file", "version"),
            file_key == F.col("file"),
        )

    # Compiled rows are partitioned by the report month they contribute to.
    def compile_lines() -> DataFrame:
        rows = ae31.readings(
            ae31.check_lines(filter_to_changed_files(lines, "ae31", ae31_key)),
            "version",
            "station_id",
        )
        return _deduplicate_with_row_ids(rows, right_closed_hour("dtm"))

    def compile_sensor_files() -> DataFrame:
        rows = avo_archive.filter_hourly_rows(
            filter_to_changed_files(sensor_archive, "avo", avo_key), stations, "version"
        )
        return _deduplicate_with_row_ids(rows, F.col("dtm"))

    readings, sensor_rows = run_concurrently(spark, compile_lines, compile_sensor_files)
    lineage_columns = ["version", "row_id", *_UNIT]
    lineage = readings.select(lineage_columns).union(
        sensor_rows.join(_select_station_sites(stations), "site").select(
            lineage_columns
        )
    )
    affected_partitions = cut_lineage(
        _find_affected_partitions(lineage, changed_files, target)
    )
    append_new(lineage, f"{target}/origins", ["month"], ["station_id"])
    active_versions = (
        known_files.join(changed_files, _FILE, "left_anti")
        .select("last.version")
        .union(changed_files.select("version"))
    )
    _merge_and_rewrite(
        readings, sensor_rows, stations, affected_partitions, active_versions, target
    )

    months = lineage.groupBy("version").agg(F.collect_set("month").alias("months"))
    ingested = changed_files.join(months, "version", "left").withColumn(
        "revision", F.expr("nvl(last.revision, 0) + 1")
    )
    append(
        ingested.select(*_FILE, "revision", "version", "months"),
        f"{target}/files",
        ["source"],
    )


def _select_station_sites(stations: DataFrame) -> DataFrame:
    return stations.selectExpr("station_id", "avo_site as site")


def _digest(columns: list[str]) -> Column:
    """Hash a row. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _compute_file_versions(rows: DataFrame, source: str, file_key: Column) -> DataFrame:
    """Return one row per file, with a hash of its name and content as its ``version``."""
    content_hash = F.sum(_digest(rows.columns).cast("decimal(28, 0)"))
    rows_by_file = rows.groupBy(F.lit(source).alias("source"), file_key.alias("file"))
    return rows_by_file.agg(F.xxhash64(F.count("*"), content_hash).alias("version"))


def _deduplicate_with_row_ids(rows: DataFrame, hour: Column) -> DataFrame:
    """Deduplicate rows within each version, and add a file-independent ``row_id`` and the ``month``."""
    derived_columns = {
        "row_id": _digest(rows.drop("version").columns),
        "month": F.trunc(hour, "month"),
    }
    return cut_lineage(rows.distinct().withColumns(derived_columns))


def _find_affected_partitions(
    lineage: DataFrame, changed_files: DataFrame, target: str
) -> DataFrame:
    """Return the station-months in which any file has added or removed a row."""
    months = touched_partitions(
        changed_files.selectExpr("explode(last.months) as month"), "month"
    )
    successors = changed_files.selectExpr(
        "last.version as version", "version as successor"
    )
    previous_lineage = read_table_or_empty(
        lineage.sparkSession, f"{target}/origins", _LINEAGE_SCHEMA, months
    ).join(successors, "version")
    combined = lineage.union(
        previous_lineage.select("successor", "row_id", *_UNIT).distinct()
    )
    return (
        combined.groupBy(lineage.columns)
        .count()
        .filter("count = 1")
        .select(_UNIT)
        .distinct()
    )


def _merge_and_rewrite(
    readings: DataFrame,
    sensor_rows: DataFrame,
    stations: DataFrame,
    affected_partitions: DataFrame,
    active_versions: DataFrame,
    target: str,
) -> None:
    """Append the new rows and rebuild ``affected_partitions`` from the rows in ``active_versions``."""
    spark = stations.sparkSession
    months = touched_partitions(affected_partitions, "month")
    lineage = read_table_or_empty(
        spark, f"{target}/origins", _LINEAGE_SCHEMA, months
    ).join(affected_partitions, _UNIT, "left_semi")
    active_lineage = lineage.join(active_versions, "version", "left_semi")

    def merge(
        rows: DataFrame, path: str, key_column: str, partitions: DataFrame
    ) -> DataFrame:
        def read_stored() -> DataFrame:
            return read_table_or_empty(spark, path, rows.schema, months).join(
                partitions, [key_column, "month"], "left_semi"
            )

        rows = (
            rows.drop("version")
            .join(partitions, [key_column, "month"], "left_semi")
            .distinct()
        )
        append(
            anti_join(rows, read_stored(), [key_column, "dtm", "row_id"]),
            path,
            ["month"],
            [key_column, "dtm"],
        )
        return read_stored().join(active_lineage, ["month", "row_id"], "left_semi")

    report_inputs = run_concurrently(
        spark,
        lambda: merge(readings, f"{target}/ae31", "station_id", affected_partitions),
        lambda: merge(
            sensor_rows,
            f"{target}/avo",
            "site",
            affected_partitions.join(_select_station_sites(stations), "station_id"),
        ),
    )
    report_rows = report.build_report(*report_inputs, stations)
    # A site may also serve another station, whose month is unaffected and only partially loaded here.
    with cached(
        report_rows.withColumn("month", F.trunc("dtm", "month")).join(
            affected_partitions, _UNIT, "left_semi"
        )
    ) as rebuilt:
        write_period_files(
            rebuilt.select(*report_rows.columns),
            f"{target}/report",
            "report",
            "dtm",
            "month",
        )
        file_path = partitioned_parquet_path("report", "month", "month").alias("file")
        write_empty_files(
            affected_partitions.join(rebuilt, _UNIT, "left_anti").select(file_path),
            f"{target}/report",
            report_rows.schema,
        )


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the report maintained by :func:`refresh_report`."""
    return read_table_or_empty(spark, f"{target}/report", report.SCHEMA)


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    withdraw_missing: bool = False,
) -> DataFrame:
    """Update the stored report from new or changed archive files.

    Files are matched to stations at ingestion time, so use a new target after changing the station-to-site
    mapping. With ``withdraw_missing``, files no longer in the archives are withdrawn from the report.
    """
    target = resolve_output_folder(spark, target, "report")
    lines = read_for_parsing(spark, data_dir, "ae31_lines")
    sensor_archive = read_table(spark, data_dir, "avo_archive")
    refresh_report(
        lines,
        sensor_archive,
        read_table(spark, data_dir, "stations"),
        target,
        withdraw_missing,
    )
    return read_report(spark, target)


JOBS = (report_incremental_refresh,)
