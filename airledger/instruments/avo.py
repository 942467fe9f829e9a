"""Parse outdoor particulate sensor data: JSON pulls from its portal and Parquet archives of earlier pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.documents import (
    elements,
    is_object,
    json_number,
    json_string,
    member,
    parse_strict_json,
)
from airledger.functions.paths import base_name
from airledger.functions.text import has_content, slugify
from airledger.functions.times import parse_zoned_timestamp
from airledger.operators.columns import compute_once

# Names of the history arrays in a pull, and the JSON paths of each entry's values.
GRANULARITIES = ("instant", "hourly", "daily", "monthly")
VALUE_PATHS = (
    *("co2", "pm1", "pr", "hm", "tp"),
    *(
        f"{size}.{leaf}"
        for size in ("pm25", "pm10")
        for leaf in ("aqius", "aqicn", "conc")
    ),
)
RAW_VALUES = tuple(path.replace(".", "_") for path in VALUE_PATHS)
# Output measurement -> raw source column. Air-quality indices are excluded.
MEASURES = {
    "co2": "co2",
    "pm1": "pm1",
    "pr": "pr",
    "hm": "hm",
    "tp": "tp",
    "pm25": "pm25_conc",
    "pm10": "pm10_conc",
}
DUST = ("pm1", "pm25", "pm10")

_FILE_NAME_PATTERN = (
    rf"(?s)\A(.*[^_])_+avo_({'|'.join(GRANULARITIES)})-(\d+)_*\.parquet\z"
)
_PULL_COLUMNS = ("station_id", "seq", "received_at")


def measure_columns() -> list[Column]:
    """Build expressions that select the measurements from the raw columns as float32."""
    return [F.expr(f"float({raw_col}) as {name}") for name, raw_col in MEASURES.items()]


def storage_period() -> Column:
    """Return the storage period for an entry. A pull covers the past year, but only with a few coarse-grained entries."""
    return F.when(F.col("granularity").isin("daily", "monthly"), "year").otherwise(
        "month"
    )


def validate_pulls(pulls_df: DataFrame) -> DataFrame:
    """Add each pull's parsed ``document``, validation ``status`` and, if the status is ``ok``, its ``site``."""
    site_name = json_string("document", "$.name")
    # is_object copies the whole object. As a fast path, a name and one array element prove a typical pull is valid.
    first_element = F.coalesce(
        *(
            member("document", f"$.historical.{granularity}[0]")
            for granularity in GRANULARITIES
        )
    )
    status = (
        F.when(site_name.isNotNull() & first_element.isNotNull(), "ok")
        .when(~has_content("body"), "empty")
        .when(~is_object("document"), "not_object")
        .when(site_name.isNull(), "no_name")
        .when(~is_object("document", "$.historical"), "no_historical")
        .otherwise("ok")
    )
    parsed_df = compute_once(pulls_df, document=parse_strict_json("body"))
    return compute_once(parsed_df, status=status).withColumn(
        "site", F.when(F.col("status") == "ok", slugify(site_name))
    )


def history(granularity: str) -> Column:
    """Return a validated pull's history array for the given granularity."""
    return elements("document", f"$.historical.{granularity}")


def parse_entry_timestamp(element: Column | str) -> Column:
    """Parse an element's ``ts`` as a timestamp, returning null if the entry is malformed."""
    return parse_zoned_timestamp(F.try_variant_get(element, "$.ts", "string"))


def explode_pull_elements(validated_df: DataFrame, *keep: str) -> DataFrame:
    """Explode the history arrays into one row per ``element``, with a 0-based ``element_no`` and ``dtm``.

    Invalid pulls and empty or missing arrays each produce one row with null element columns.
    """
    history_map = F.create_map(
        *(part for name in GRANULARITIES for part in (F.lit(name), history(name)))
    )
    exploded_arrays = F.explode_outer(
        F.when(F.col("status") == "ok", history_map)
    ).alias("granularity", "elements")
    exploded_elements = F.posexplode_outer("elements").alias("element_no", "element")
    exploded_df = validated_df.select(*_PULL_COLUMNS, *keep, exploded_arrays).select(
        *_PULL_COLUMNS, *keep, "granularity", exploded_elements
    )
    return compute_once(exploded_df, dtm=parse_entry_timestamp("element"))


def entries(validated_df: DataFrame) -> DataFrame:
    """Flatten the well-formed entries of valid pulls into rows with float32 values."""
    value_cols = (
        json_number("element", f"$.{path}").cast("float") for path in VALUE_PATHS
    )
    entries_df = explode_pull_elements(validated_df, "site").filter("dtm is not null")
    return entries_df.withColumns(dict(zip(RAW_VALUES, value_cols))).drop("element")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return invalid pulls and the malformed entries of valid pulls, each with its rejection reason and JSON text."""
    is_ok = F.col("status") == "ok"
    # An invalid pull has no arrays to explode, so it passes through as a single row with its raw body.
    pulls_df = validated_df.withColumn("body", F.when(~is_ok, F.col("body")))
    return (
        explode_pull_elements(pulls_df, "status", "body")
        .filter(~is_ok | (F.isnotnull("element_no") & F.isnull("dtm")))
        .select(
            *_PULL_COLUMNS,
            "granularity",
            "element_no",
            F.when(is_ok, "bad_entry").otherwise(F.col("status")).alias("reason"),
            F.when(is_ok, F.to_json("element"))
            .otherwise(F.col("body"))
            .alias("json_text"),
        )
    )


def with_file_name_parts(df: DataFrame) -> DataFrame:
    """Add ``site``, ``granularity`` and ``file_key`` from ``file_name`` or ``file_path``; null for unrecognized names."""
    file_name = (
        F.col("file_name") if "file_name" in df.columns else base_name("file_path")
    )
    # Only the site can contain the "/" delimiter, so it goes last.
    parts = F.split(
        F.regexp_replace(file_name, rf"{_FILE_NAME_PATTERN}|\A.*", "$2/$3/$1"), "/", 3
    )
    part_names = ("granularity", "file_key", "site")
    part_cols = {
        name: F.nullif(F.get("_parts", index), F.lit(""))
        for index, name in enumerate(part_names)
    }
    return compute_once(df, _parts=parts).withColumns(part_cols).drop("_parts")


def archived_timestamp() -> Column:
    """Return an archived row's timestamp from whichever column its file's schema version uses."""
    return F.coalesce("ts_time", "dtm", parse_zoned_timestamp(F.col("ts_text")))
