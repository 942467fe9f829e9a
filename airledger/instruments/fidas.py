"""Parse Fidas particle counter frames, such as ``417<sendVal 60=212.5;61=0.0071>C2``, sent every five seconds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.numbers import NUMBER_PATTERN, parse_number
from airledger.functions.runs import find_run_boundaries, rebatch_by_key
from airledger.functions.text import (
    WHITESPACE_PATTERN,
    as_column,
    full_match,
    trim_whitespace,
)
from airledger.operators.columns import compute_once
from airledger.operators.frames import END_MARK

# Field codes: the alarms, then particle count and masses in mg/m³, then the first size bin.
ALARM_CODES = tuple(str(code) for code in range(8))
MAIN_FIELDS = {
    "cn": "60",
    "pm1": "61",
    "pm25": "62",
    "pm4": "63",
    "pm10": "64",
    "pm_total": "65",
}
MASS_CODES = tuple(code for name, code in MAIN_FIELDS.items() if name.startswith("pm"))
FIRST_SIZE_BIN = 110
MICROGRAMS_PER_MILLIGRAM = 1000

_FRAME_HEADER_PATTERN = rf"\d{{1,18}}{WHITESPACE_PATTERN}*+<"
_MINUTE_KEYS = ["station_id", "minute_start"]
_SUMMARY_SCHEMA = "n_records bigint, cells array<struct<code: string, val: double>>, counts array<bigint>"
_NUMERIC_PAIRS_PATTERN = r"(?:\d++=-?+\d++\.?+\d*+(?:;(?!\z)|\z))++"


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add the trimmed ``frame_text`` and any rejection ``reason`` to reassembled frames and trailing fragments."""
    reason = (
        F.when(F.col("frame_no") == 0, "unfinished")
        .when(
            full_match("frame_text", rf"{_FRAME_HEADER_PATTERN}[^<>]*+{END_MARK}"),
            F.lit(None),
        )
        .when(F.col("frame_text").rlike(rf"\A{_FRAME_HEADER_PATTERN}"), "torn")
        .otherwise("bad_id")
    )
    return compute_once(
        frames.withColumn("frame_text", trim_whitespace("text")), reason=reason
    )


def well_formed(validated_df: DataFrame) -> DataFrame:
    """Return the valid frames from the output of :func:`validate_frames`."""
    return validated_df.filter("reason is null").select(
        "station_id", "seq", "frame_no", "dtm", "frame_text"
    )


def extract_pair_text(frame: Column | str = "frame_text") -> Column:
    """Extract the body of a valid frame, without the leading ``sendVal`` and the space after it."""
    return F.regexp_extract(frame, r"<(?:sendVal)? ?([^>]*+)", 1)


def record_id(frame: Column | str = "frame_text") -> Column:
    """Extract the numeric prefix of a valid frame. Values repeat, so it is not a unique key."""
    return F.regexp_extract(frame, r"\d+", 0).cast("bigint")


def extract_checksum(frame: Column | str = "frame_text") -> Column:
    """Extract the two-digit hex checksum at the end of a frame, exactly as sent."""
    return F.substring_index(frame, ">", -1)


def expected_checksum(
    frame: Column | str = "frame_text", rule: str = "crc32"
) -> Column:
    """Compute the checksum of the trimmed pairs using one of ``CHECKSUM_RULES``, as two uppercase hex digits."""
    if rule not in CHECKSUM_RULES:
        raise ValueError(
            f"Unknown checksum rule {rule!r}; choose one of {', '.join(CHECKSUM_RULES)}."
        )
    return F.lpad(
        F.hex(
            CHECKSUM_RULES[rule](
                trim_whitespace(extract_pair_text(frame)).cast("binary")
            ).bitwiseAND(255)
        ),
        2,
        "0",
    )


def _fold_bytes(merge: Callable[[Column, Column], Column], content: Column) -> Column:
    chars = F.split(F.decode(content, "ISO-8859-1"), "")
    return F.aggregate(chars, F.lit(0), lambda acc, byte: merge(acc, F.ascii(byte)))


# Checksum algorithms a particle counter may use. The checksum is the low byte of the result.
CHECKSUM_RULES = {
    "crc32": F.crc32,
    "sum": partial(_fold_bytes, lambda acc, byte: (acc + byte) % 256),
    "xor": partial(_fold_bytes, lambda acc, byte: acc.bitwiseXOR(byte)),
}


def explode_field_values(frames: DataFrame) -> DataFrame:
    """Explode valid frames into one row per field, with ``code``, ``val`` and a zero-based ``field_no``.

    Non-numeric values become NaN. If a frame contains a duplicate code, its last value is kept.
    """
    pairs, value = F.col("_pairs"), F.col("_value")
    # Fast path: nearly all frames hold only plain numeric pairs and need no normalization or per-value validation.
    is_plain = F.col("_is_plain")
    fields = F.str_to_map(
        F.when(is_plain, pairs).otherwise(_normalize_pairs(pairs)),
        F.lit(";"),
        F.lit("="),
    )
    parsed_value = F.when(is_plain, value.cast("double")).otherwise(parse_number(value))
    return (
        frames.withColumn("_pairs", extract_pair_text())
        .withColumn("_is_plain", full_match(pairs, _NUMERIC_PAIRS_PATTERN))
        .select("*", F.posexplode(fields).alias("field_no", "code", "_value"))
        .filter(value.isNotNull())
        .withColumn("val", F.coalesce(parsed_value, F.lit(float("nan"))))
        .drop("frame_text", "_pairs", "_is_plain", "_value")
    )


def _normalize_pairs(pairs: Column) -> Column:
    """Strip whitespace around codes and values, and drop entries that have no ``=``."""
    valid_pairs = F.regexp_replace(pairs, r"(?<![^;])[^;=]*+(?:;|\z)", "")
    return F.regexp_replace(
        F.regexp_replace(
            trim_whitespace(valid_pairs),
            rf"{WHITESPACE_PATTERN}*([;=]){WHITESPACE_PATTERN}*",
            "$1",
        ),
        r";\z",
        "",
    )


def compute_minute_medians(frames: DataFrame) -> DataFrame:
    """Compute ``median_value`` and the sample count ``n_values`` per station, minute and ``code``."""
    fields_df = aggregate_by_minute(frames).selectExpr(
        *_MINUTE_KEYS, "inline(arrays_zip(cells, counts))"
    )
    return fields_df.selectExpr(
        *_MINUTE_KEYS, "cells.code", "counts as n_values", "cells.val as median_value"
    )


def aggregate_by_minute(frames: DataFrame) -> DataFrame:
    """Aggregate by station and minute into ``n_records``, the medians as sorted ``cells``, and sample ``counts``.

    Fields are parsed as in :func:`explode_field_values`, and NaN sorts above all numbers. A frame is far smaller
    than its exploded fields, so Spark shuffles and sorts whole frames and never explodes them into rows.
    """
    pairs = F.col("pairs")
    numeric_pairs = F.regexp_replace(
        _normalize_pairs(pairs),
        rf"(?<![^;])([^;=]*+)=(?!{NUMBER_PATTERN}(?:;|\z))[^;]*+",
        "$1=NaN",
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.filter(pc.not_equal(batch["pairs"], "")) for batch in batches
        )
        for minute_frames in rebatch_by_key(filtered_batches, _MINUTE_KEYS):
            yield from _summarise_minutes(minute_frames).to_batches()

    keyed_df = frames.select(
        "station_id",
        F.date_trunc("minute", "dtm").alias("minute_start"),
        extract_pair_text().alias("pairs"),
    )
    return (
        keyed_df.repartition(*_MINUTE_KEYS)
        .sortWithinPartitions(*_MINUTE_KEYS)
        .withColumn(
            "pairs",
            F.when(full_match(pairs, _NUMERIC_PAIRS_PATTERN), pairs).otherwise(
                numeric_pairs
            ),
        )
        .mapInArrow(
            aggregate_partition,
            StructType(
                [
                    *keyed_df.select(_MINUTE_KEYS).schema,
                    *StructType.fromDDL(_SUMMARY_SCHEMA),
                ]
            ),
        )
    )


def _summarise_minutes(frames: pa.Table) -> pa.Table:
    """Aggregate complete station-minute groups of frames. All ``pairs`` must have the format ``code=number``."""
    boundaries = find_run_boundaries(frames.select(_MINUTE_KEYS))
    token_lists = pc.split_pattern(
        pc.replace_substring(frames["pairs"].combine_chunks(), "=", ";"), ";"
    )
    frame_indices = token_lists.value_parent_indices().to_numpy()[::2]
    tokens = token_lists.flatten()
    codes = tokens.take(np.arange(0, len(tokens), 2)).dictionary_encode()
    values = tokens.take(np.arange(1, len(tokens), 2)).cast(pa.float64()).to_numpy()
    sorted_codes = codes.dictionary.sort()
    code_ranks = np.argsort(pc.sort_indices(codes.dictionary).to_numpy())
    minute_indices = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
    group_keys = (
        minute_indices[frame_indices] * len(sorted_codes)
        + code_ranks[codes.indices.to_numpy()]
    )
    order = np.argsort(group_keys, kind="stable")
    # Deduplicate codes within each frame, keeping the last value.
    order = order[
        np.append(
            (np.diff(group_keys[order]) != 0) | (np.diff(frame_indices[order]) != 0),
            True,
        )
    ]
    starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    counts = np.diff(starts, append=len(order))
    unique_keys = group_keys[order[starts]]
    medians = pa.array(_segment_medians(values[order], starts, counts))
    cells = pa.StructArray.from_arrays(
        [sorted_codes.take(unique_keys % len(sorted_codes)), medians], ["code", "val"]
    )
    offsets = pa.array(
        np.searchsorted(unique_keys, np.arange(len(boundaries)) * len(sorted_codes)),
        pa.int32(),
    )
    return (
        frames.select(_MINUTE_KEYS)
        .take(boundaries[:-1])
        .append_column("n_records", pa.array(np.diff(boundaries)))
        .append_column("cells", pa.ListArray.from_arrays(offsets, cells))
        .append_column("counts", pa.ListArray.from_arrays(offsets, counts))
    )


def _segment_medians(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the median of each segment. Equal-length segments are sorted together as the rows of a matrix."""
    medians = np.empty(len(starts))
    for count in np.unique(counts):
        segment_indices = np.flatnonzero(counts == count)
        segments = values[starts[segment_indices, None] + np.arange(count)]
        middle_indices = np.array([(count - 1) // 2, count // 2])
        # Sorting leaves -0.0 and 0.0 in arbitrary order. Rank -0.0 first so that retries are byte-identical.
        is_negative = middle_indices < np.signbit(segments).sum(axis=1, keepdims=True)
        lower, upper = np.copysign(
            np.sort(segments)[:, middle_indices], np.where(is_negative, -1.0, 1.0)
        ).T
        with np.errstate(invalid="ignore"):
            medians[segment_indices] = lower / 2 + upper / 2
    return medians


def content(cells_col: str = "cells") -> Column:
    """Canonicalize an archived row's cells: drop null codes and values, keep the last value per code, and sort."""
    non_null_cells = (
        f"filter(`{cells_col}`, cell -> cell.code is not null and cell.val is not null)"
    )
    return F.sort_array(F.map_entries(F.map_from_entries(F.expr(non_null_cells)))).cast(
        "array<struct<code: string, val: double>>"
    )


def parse_code_number(code: Column | str) -> Column:
    """Parse a code of one to nine digits as an integer; return null for anything else."""
    return F.when(full_match(code, r"\d{1,9}"), as_column(code).cast("int"))
