"""Validate and flatten sensor portal responses, and maintain a table of their latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.documents import is_object
from airledger.functions.flatten import flatten_json, flatten_json_lists, scalar_text
from airledger.functions.paths import encode_file_name
from airledger.functions.times import parse_zoned_timestamp
from airledger.instruments import avo
from airledger.session import (
    cached,
    cut_lineage,
    resolve_output_folder,
    run_concurrently,
)
from airledger.sinks.entry_files import build_key_catalog, publish_by_site
from airledger.sinks.files import write_parquet_files
from airledger.sinks.journal import AppendOnlyTable
from airledger.sinks.tables import publish, read_table_or_empty
from airledger.sources.tables import read_for_parsing, read_table

_SERIES_POINT_KEY = ("site", "granularity", "dtm")
_LEAVES_TYPE = "array<struct<flat_name: string, kind: string, number_value: float, text_value: string, list_length: int>>"
_LATEST_SCHEMA = f"""site string, granularity string, dtm timestamp, pulled_at timestamp,
    {", ".join(f"{name} float" for name in avo.MEASURES)}, n_versions bigint"""


def _read_checked_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return avo.validate_pulls(read_for_parsing(spark, data_dir, "avo_pulls"))


def _read_distinct_checked_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return avo.validate_pulls(read_table(spark, data_dir, "avo_pulls").distinct())


def avo_pull_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each pull and count its entries."""
    history_arrays = {name: avo.history(name) for name in avo.GRANULARITIES}
    metrics = {
        "has_current": is_object("document", "$.current"),
        **{f"n_{name}": F.size(entries) for name, entries in history_arrays.items()},
        "n_bad_entries": F.size(
            F.filter(
                F.concat(*history_arrays.values()),
                lambda entry: avo.parse_entry_timestamp(entry).isNull(),
            )
        ),
    }
    is_ok = F.col("status") == "ok"
    metric_columns = (
        F.when(is_ok, metric).alias(name) for name, metric in metrics.items()
    )
    return (
        _read_checked_pulls(spark, data_dir)
        .select("station_id", "seq", "status", "site", *metric_columns)
        .distinct()
    )


def avo_current_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten each pull's ``current`` snapshot into one row per leaf."""
    return (
        _read_checked_pulls(spark, data_dir)
        .filter((F.col("status") == "ok") & is_object("document", "$.current"))
        .select(
            "station_id",
            "seq",
            "site",
            F.from_json("body", "current string")["current"].alias("snapshot"),
        )
        .distinct()
        .select("station_id", "seq", "site", F.inline(flatten_json(F.col("snapshot"))))
        .select(
            "station_id",
            "seq",
            "flat_name",
            "site",
            "kind",
            "number_value",
            "text_value",
            "list_length",
        )
    )


def flatten_valid_entries(validated_pulls: DataFrame) -> DataFrame:
    """Return the well-formed entries of valid pulls, each with all its ``leaves`` sorted by name."""
    entries = F.inline_outer(
        flatten_json_lists(F.col("body"), "historical", avo.GRANULARITIES)
    )
    timestamp_text = F.expr(
        "get(filter(leaves, leaf -> leaf.flat_name = 'ts' and leaf.kind = 'string'), 0).text_value"
    )
    return (
        validated_pulls.filter("status = 'ok'")
        .select(
            "station_id",
            "seq",
            "received_at",
            "site",
            entries.alias("granularity", "entry_no", "leaves"),
        )
        .withColumns(
            {
                "dtm": parse_zoned_timestamp(timestamp_text),
                "leaves": F.expr(f"sort_array(cast(leaves as {_LEAVES_TYPE}))"),
            }
        )
        .filter("dtm is not null")
    )


def avo_history_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None, distinct: bool = True
) -> DataFrame:
    """Recursively flatten each historical entry, including unknown keys, and return one row per leaf.

    Each site's entries are written to ``target/entries`` with one column per flattened name, and are deduplicated if
    ``distinct`` is set. Malformed pulls and entries are written to ``target/quarantine``.
    """
    target = resolve_output_folder(spark, target, "avo-history")
    with cached(_read_distinct_checked_pulls(spark, data_dir)) as validated_pulls:
        entries, _ = run_concurrently(
            spark,
            lambda: cut_lineage(flatten_valid_entries(validated_pulls)),
            lambda: publish(
                avo.get_rejected_records(validated_pulls).hint("rebalance"),
                f"{target}/quarantine",
            ),
        )
    output_entries = entries.select(*_SERIES_POINT_KEY, "leaves")
    publish_by_site(
        output_entries.distinct() if distinct else output_entries, f"{target}/entries"
    )
    return entries.select("*", F.inline("leaves")).select(
        *(
            "station_id",
            "seq",
            "granularity",
            "entry_no",
            "flat_name",
            "site",
            "dtm",
            "kind",
            "number_value",
        ),
        scalar_text(),
        "list_length",
    )


def avo_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys in each site's entries with their first occurrence, frequency, value types and column name."""
    return build_key_catalog(
        flatten_valid_entries(_read_distinct_checked_pulls(spark, data_dir))
    )


def entry_journal(path: str) -> AppendOnlyTable:
    """Return an append-only table of sensor entries, partitioned so a pull's lookback touches only small files."""
    return AppendOnlyTable(
        path, "dtm", avo.storage_period(), owner=("site", "granularity")
    )


def upsert_latest(pulls: DataFrame, target: str) -> None:
    """Upsert a batch of pulls into ``target/latest``, rewriting only the affected periods of each site.

    ``target/versions`` stores each version of a value with its latest occurrence per batch. The latest
    version is selected from that history, so upserts are idempotent and batches may arrive in any order.
    """
    arrival_order = F.struct("received_at", "station_id", "seq", "element_no")
    versions = (
        avo.entries(avo.validate_pulls(pulls))
        .groupBy(*_SERIES_POINT_KEY, *avo.measure_columns())
        .agg(F.max(arrival_order).alias("sighting"))
    )
    journal = entry_journal(f"{target}/versions")
    period_start = F.date_format(journal.period_start(), "yyyy-MM-dd")
    file_path = F.format_string(
        "granularity=%s/since=%s/%s.parquet",
        "granularity",
        period_start,
        encode_file_name("site"),
    )
    with journal.revising(versions) as affected_periods:
        write_parquet_files(
            _get_latest_versions(affected_periods).withColumn("file", file_path),
            f"{target}/latest",
            ["dtm"],
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct(F.col("sighting.received_at").alias("pulled_at"), *avo.MEASURES),
        "sighting",
    )
    return (
        versions.groupBy(*_SERIES_POINT_KEY)
        .agg(
            latest_version.alias("winner"),
            F.count_distinct(F.struct(*avo.MEASURES)).alias("n_versions"),
        )
        .select(*_SERIES_POINT_KEY, "winner.*", "n_versions")
    )


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by :func:`upsert_latest`."""
    return read_table_or_empty(spark, f"{target}/latest", _LATEST_SCHEMA)


def avo_latest_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table with the latest version of each sensor value, as later pulls revise earlier ones."""
    target = resolve_output_folder(spark, target, "avo-latest")
    upsert_latest(read_for_parsing(spark, data_dir, "avo_pulls"), target)
    return read_latest(spark, target)


JOBS = (
    avo_pull_check,
    avo_current_flatten,
    avo_history_flatten,
    avo_key_catalog,
    avo_latest_values,
)
