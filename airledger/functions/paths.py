"""Column expressions for parsing paths and building archive file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.times import interval_folder, interval_key, interval_start

# Parquet file period -> (partition directory date format, file name date format).
_PARQUET_PERIODS = {
    "hour": ("'year='yyyy/'month='MM/'day='dd", "yyyyMMddHH"),
    "day": ("'year='yyyy/'month='MM", "yyyyMMdd"),
    "month": ("'year='yyyy", "yyyyMM"),
}


def split_path(path: Column | str) -> Column:
    """Split a path on forward slashes or backslashes, dropping empty and ``.`` segments."""
    segments = F.split(F.replace(path, F.lit("\\"), F.lit("/")), "/")
    return F.array_remove(F.array_remove(segments, ""), ".")


def relative_segments(path: Column, root: Column) -> Column:
    """Return the segments of ``path`` relative to ``root``, or null if it is not a descendant of ``root``."""
    depth = F.array_size(root)
    is_descendant = (F.array_size(path) > depth) & (F.slice(path, 1, depth) == root)
    return F.when(is_descendant, F.slice(path, depth + 1, F.array_size(path)))


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def is_in_station_folder(*parts: Column) -> Column:
    """Build a relative path under the row's ``station_id`` partition directory."""
    return F.concat_ws("/", F.concat(F.lit("station_id="), "station_id"), *parts)


def block_file_path(block: Column) -> Column:
    """Build the Parquet path for a block of a station's feed, aliased as ``file``."""
    return is_in_station_folder(F.concat(block, F.lit(".parquet"))).alias("file")


def interval_file_name(
    prefix: str, extension: str, timestamp: Column | str, minutes: Column
) -> Column:
    """Build the text file name for the reporting interval containing the timestamp."""
    return F.format_string(
        f"{prefix}-%s.{extension}",
        interval_key(interval_start(timestamp, minutes), minutes),
    )


def interval_file_path(
    prefix: str, extension: str, timestamp: Column | str, minutes: Column
) -> Column:
    """Build the path of a reporting interval's text file under the station's date directories."""
    return is_in_station_folder(
        interval_folder(timestamp, minutes),
        interval_file_name(prefix, extension, timestamp, minutes),
    )


def partitioned_parquet_path(
    prefix: str, timestamp: Column | str, period: str
) -> Column:
    """Build a station's hourly, daily or monthly Parquet path in a layout that supports partition pruning."""
    partition_format, key_format = _PARQUET_PERIODS[period]
    return is_in_station_folder(
        F.date_format(
            timestamp, f"{partition_format}/'{prefix}-'{key_format}'.parquet'"
        )
    )


def encode_file_name(text: Column | str) -> Column:
    """Encode a string as a unique ASCII file name that is safe from path traversal.

    Uses percent-encoding, falling back to a SHA-1 digest if the name would be too long, empty or hidden.
    """
    encoded = F.replace(
        F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    return F.when(encoded.rlike(r"\A[^_.].{0,150}\z"), encoded).otherwise(
        F.concat(F.lit("~"), F.sha1(text))
    )


def percent_decode(path: Column | str) -> Column:
    """Reverse the percent-encoding of :func:`encode_file_name`, leaving unencoded paths unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
