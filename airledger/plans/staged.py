"""Read, validate and compile the zipped hourly files in the staging folders."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import month_key
from airledger.instruments import ae31, aurora, ozone
from airledger.plans.intake import SourceFormat, sync_from_listing
from airledger.session import (
    cached,
    cut_lineage,
    resolve_output_folder,
    run_concurrently,
)
from airledger.sinks.tables import (
    publish,
    publish_by_month,
    publish_validation_errors,
    read_published,
)
from airledger.sources.files import TEXT_OR_ZIP, ZIP, read_members, read_staging
from airledger.sources.station_files import FolderListing, list_folder
from airledger.sources.tables import read_for_parsing
from airledger.sources.zips import (
    is_instrument_member,
    explode_member_lines,
    unreadable,
    unzip,
    explode_lines_outer,
)

_ZIP_KEY = ["station_id", "file_path"]


class LineFormat(NamedTuple):
    """Functions that validate an instrument's lines and parse them into typed rows."""

    check: Callable[[DataFrame], DataFrame]
    parse: Callable[..., DataFrame]


FORMATS = {
    "ozone": LineFormat(ozone.check_lines, ozone.records),
    "aurora": LineFormat(aurora.check_minute_lines, aurora.minutes),
    "ae31": LineFormat(ae31.check_lines, ae31.readings),
}


def read_staged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the members of all staged zip files."""
    return unzip(read_for_parsing(spark, data_dir, "staged_files"))


def check_member_lines(members: DataFrame, instrument: str) -> DataFrame:
    """Return the lines of an instrument's zip members, each with its ``kind`` and, if invalid, the ``reason``."""
    return FORMATS[instrument].check(
        explode_member_lines(members.filter(is_instrument_member(instrument)))
    )


def parse_valid_rows(
    members: DataFrame, instrument: str, *passthrough_columns: str
) -> DataFrame:
    """Parse the valid lines of an instrument's zip members, keeping duplicates."""
    return FORMATS[instrument].parse(
        check_member_lines(members, instrument), *passthrough_columns, "station_id"
    )


def compiled(members: DataFrame, instrument: str) -> DataFrame:
    """Return the deduplicated rows. Rows with the same timestamp but different values are all kept."""
    return parse_valid_rows(members, instrument).distinct()


def with_line_validation(members: DataFrame, instruments: Iterable[str]) -> DataFrame:
    """Apply :func:`explode_lines_outer` and add ``kind`` and ``reason`` to the instruments' lines in one pass."""
    null_string = F.lit(None).cast("string")
    lines = explode_lines_outer(members).withColumnRenamed("line_text", "_line")
    base_columns = lines.columns
    lines = lines.withColumns({"_kind": null_string, "_reason": null_string})
    for instrument in instruments:
        matches_instrument = is_instrument_member(instrument)
        validated = FORMATS[instrument].check(
            lines.withColumn("line_text", F.when(matches_instrument, F.col("_line")))
        )
        lines = validated.select(
            *base_columns,
            F.when(matches_instrument, F.col("kind"))
            .otherwise(F.col("_kind"))
            .alias("_kind"),
            F.when(matches_instrument, F.col("reason"))
            .otherwise(F.col("_reason"))
            .alias("_reason"),
        )
    return lines.withColumnsRenamed(
        {"_line": "line_text", "_kind": "kind", "_reason": "reason"}
    )


def find_rejected_rows(members: DataFrame, instruments: Iterable[str]) -> DataFrame:
    """Return unreadable zips and the instruments' invalid lines, each with its ``reason``."""
    reason = F.expr("if(readable, reason, 'unreadable_zip')")
    validated = with_line_validation(members, instruments).withColumn("reason", reason)
    return validated.filter("reason is not null").drop("readable", "kind")


def store_compiled(
    members: DataFrame, instrument: str, target: str | None, incremental: bool = False
) -> DataFrame:
    """Publish an instrument's rows to ``target/compiled``, quarantine rejected input, and return the table."""
    spark, target = members.sparkSession, resolve_output_folder(
        members.sparkSession, target, instrument
    )
    with cached(
        members.filter(is_instrument_member(instrument) | ~F.col("readable"))
    ) as selected_members:
        rows = compiled(selected_members, instrument)
        loaded_files = members.select(_ZIP_KEY) if incremental else None
        published, _ = run_concurrently(
            spark,
            lambda: publish_by_month(
                rows, f"{target}/compiled", ["station_id"], incremental=incremental
            ),
            lambda: publish_validation_errors(
                find_rejected_rows(selected_members, [instrument]),
                f"{target}/quarantine",
                loaded_files,
            ),
        )
    return published


def ozone_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Compile the zipped hourly ozone files into one typed, deduplicated dataset."""
    return store_compiled(
        read_staged_members(spark, data_dir), "ozone", target, incremental
    )


def aurora_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Compile the zipped hourly nephelometer files into one typed, deduplicated dataset."""
    return store_compiled(
        read_staged_members(spark, data_dir), "aurora", target, incremental
    )


def _compile_folder(
    listing: FolderListing,
    instrument: str,
    target: str | None,
    station_id: int | None,
    incremental: bool,
) -> DataFrame:
    spark = listing.spark
    source_format = SourceFormat(
        TEXT_OR_ZIP,
        lambda files: read_members(spark, files, station_id).filter(
            is_instrument_member(instrument) | ~F.col("readable")
        ),
        lambda members: parse_valid_rows(members, instrument, "file_path").withColumn(
            "month", month_key("dtm")
        ),
        {"quarantine": lambda members: find_rejected_rows(members, [instrument])},
        (instrument, station_id),
    )
    snapshot = sync_from_listing(
        listing,
        source_format,
        resolve_output_folder(spark, target, instrument),
        incremental,
    )
    return read_published(spark, snapshot.path).drop("month")


def ozone_compile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
    incremental: bool = True,
    since: str | None = None,
) -> DataFrame:
    """Compile the hourly ozone files anywhere under ``data_dir``, plain or zipped.

    Dated folders that end before the ``since`` date are assumed unchanged and are not listed.
    """
    return _compile_folder(
        list_folder(spark, data_dir, since), "ozone", target, station_id, incremental
    )


def aurora_compile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
    incremental: bool = True,
    since: str | None = None,
) -> DataFrame:
    """Compile the hourly nephelometer files anywhere under ``data_dir``, plain or zipped.

    Dated folders that end before the ``since`` date are assumed unchanged and are not listed.
    """
    return _compile_folder(
        list_folder(spark, data_dir, since), "aurora", target, station_id, incremental
    )


def extract_zip_lines(staged_files: DataFrame, target: str) -> DataFrame:
    """Return every line of the readable zips with its source. Record unreadable zips in ``target/unreadable``."""
    members = cut_lineage(unzip(staged_files))
    publish(unreadable(members).hint("rebalance"), f"{target}/unreadable")
    return explode_member_lines(members)


def staged_zip_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
) -> DataFrame:
    """Read the text of all zip files anywhere under ``data_dir``, one row per line."""
    return extract_zip_lines(
        read_staging(spark, data_dir, station_id, ZIP),
        resolve_output_folder(spark, target, "zips"),
    )


def staged_zip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged zip is readable and how many of its lines are valid."""
    count_exprs = {
        "n_members": "int(count_if(member_no is not null and coalesce(line_no, 1) = 1))",
        "n_headers": "count_if(kind = 'header')",
        "n_good": "count_if(kind = 'data' and reason is null)",
        "n_bad": "count(reason)",
    }
    return (
        with_line_validation(read_staged_members(spark, data_dir), FORMATS)
        .groupBy(*_ZIP_KEY, "readable")
        .agg(
            *(
                F.expr(f"if(readable, {count_expr}, null) as {name}")
                for name, count_expr in count_exprs.items()
            )
        )
    )


JOBS = (
    ozone_compile,
    aurora_compile,
    ozone_compile_files,
    aurora_compile_files,
    staged_zip_lines,
    staged_zip_check,
)
