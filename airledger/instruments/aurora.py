"""Parse Aurora nephelometer data: light scattering sampled every five seconds and stored as one-minute means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import NUMBER_OR_NAN_PATTERN, fixed_decimals, parse_hex
from airledger.functions.text import (
    WHITESPACE_PATTERN,
    full_match,
    has_content,
    trim_whitespace,
)
from airledger.functions.times import (
    ISO_SECONDS_FORMAT,
    round_to_minute,
    parse_timestamp,
)
from airledger.operators.columns import compute_once

# Header of the minute-mean files. It also defines the field order of a reading.
FILE_HEADER = "dtm,ssp1,ssp2,ssp3,sbsp1,sbsp2,sbsp3,sample_temp,enclosure_temp,RH,pressure,major_state,DIO_state"
FILE_PREFIX = "aurora3000"
VALUES = tuple(FILE_HEADER.lower().split(",")[1:])
SCATTERING = VALUES[:6]
DECIMAL_VALUES = VALUES[:-1]
N_FIELDS = 1 + len(VALUES)
READING_SCHEMA = f"""station_id bigint, seq bigint, received_at timestamp, dtm timestamp,
    {", ".join(f"{name} double" for name in DECIMAL_VALUES)}, dio_state bigint"""


def _split(lines: DataFrame, value_pattern: str, n_values: int) -> DataFrame:
    """Add ``fields`` and a ``_numeric`` flag for whether the first ``n_values`` after the timestamp match the pattern."""
    line_pattern = rf"[^,]*+(?:,{WHITESPACE_PATTERN}*+{value_pattern}{WHITESPACE_PATTERN}*+){{{n_values}}}(?:,.*)?"
    return compute_once(
        lines,
        fields=F.split("line_text", ","),
        _numeric=full_match("line_text", line_pattern),
    )


def _cast_double_exprs(field_names: tuple[str, ...]) -> list[str]:
    return [
        f"try_cast(fields[{i}] as double) as {name}"
        for i, name in enumerate(field_names, 1)
    ]


def validate_readings(serial_lines: DataFrame) -> DataFrame:
    """Filter the serial feed to Aurora lines and add a rejection ``reason``, which is null for valid readings."""
    reason = (
        F.when(~has_content("line_text"), "empty")
        .when(F.size("fields") != N_FIELDS, "field_count")
        .when(F.isnull("dtm"), "bad_stamp")
        .when(~F.col("_numeric"), "bad_number")
        .when(F.isnull("dio_state"), "bad_hex")
    )
    return (
        _split(
            serial_lines.filter("instrument = 'aurora'"),
            NUMBER_OR_NAN_PATTERN,
            len(DECIMAL_VALUES),
        )
        .withColumn("dtm", parse_timestamp(trim_whitespace(F.get("fields", 0)), " "))
        .withColumn(
            "dio_state", parse_hex(trim_whitespace(F.get("fields", N_FIELDS - 1)))
        )
        .withColumn("reason", reason)
        .drop("_numeric")
    )


def readings(checked: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`validate_readings` as typed rows."""
    return checked.filter("reason is null").selectExpr(
        "station_id",
        "seq",
        "received_at",
        "dtm",
        *_cast_double_exprs(DECIMAL_VALUES),
        "dio_state",
    )


def get_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and rejection reason."""
    return checked.filter("reason is not null").select(
        "station_id", "seq", "received_at", "reason", "line_text"
    )


def compute_minute_sums(
    distinct_readings: DataFrame, *group_keys: Column | str, time: str = "dtm"
) -> DataFrame:
    """Compute partial aggregates (``sums``) per minute of ``time``, as input to :func:`compute_minute_means`.

    ``group_keys`` may split a minute's readings arbitrarily. Besides the count and totals, ``sums`` tracks the latest
    reading by event time and the latest by arrival order.
    """
    partial_aggs = F.struct(
        F.count("*").alias("n_readings"),
        F.max(F.struct("dtm", "seq", "dio_state")).alias("by_stamp"),
        F.max(F.struct("seq", "received_at")).alias("by_arrival"),
        *(F.expr(f"sum(double({name})) as {name}") for name in VALUES),
    )
    return distinct_readings.groupBy(
        *group_keys, F.date_trunc("minute", time).alias("minute_start")
    ).agg(partial_aggs.alias("sums"))


def compute_minute_means(sums_df: DataFrame, *group_keys: str) -> DataFrame:
    """Merge the partial aggregates from :func:`compute_minute_sums` into per-minute means.

    ``dtm``, the timestamp written to files, is the latest event time rounded to the nearest minute, so two minutes
    can share it. The latest status word is also included, since its mean is not meaningful.
    """
    return sums_df.groupBy(*group_keys, "minute_start").agg(
        round_to_minute(F.max("sums.by_stamp.dtm")).alias("dtm"),
        F.sum("sums.n_readings").alias("n_readings"),
        *(
            F.expr(f"sum(sums.{name}) / sum(sums.n_readings) as {name}")
            for name in VALUES
        ),
        F.max("sums.by_stamp")["dio_state"].alias("last_dio_state"),
    )


def format_minute_line() -> Column:
    """Format a row of minute means as a CSV line."""
    return F.concat_ws(
        ",", F.date_format("dtm", ISO_SECONDS_FORMAT), *map(fixed_decimals, VALUES)
    )


def check_minute_lines(lines: DataFrame) -> DataFrame:
    """Validate minute-mean file lines, adding ``kind``, ``fields``, ``dtm`` and a ``reason`` for invalid data lines."""
    kind = F.when(F.col("line_text").startswith("dtm,"), "header").when(
        has_content("line_text"), "data"
    )
    reason = F.expr(f"""case when kind != 'data' then null
                 when size(fields) != {N_FIELDS} then 'field_count'
                 when dtm is null then 'bad_stamp'
                 when not _numeric then 'bad_number' end""")
    return (
        _split(lines, f"{NUMBER_OR_NAN_PATTERN}?+", len(VALUES))
        .withColumns(
            {
                "kind": kind.otherwise("blank"),
                "dtm": parse_timestamp(trim_whitespace(F.get("fields", 0))),
            }
        )
        .withColumn("reason", reason)
        .drop("_numeric")
    )


def minutes(checked: DataFrame, *keep: str) -> DataFrame:
    """Return the valid data lines from :func:`check_minute_lines` as typed rows."""
    return checked.filter("kind = 'data' and reason is null").selectExpr(
        *keep, "dtm", *_cast_double_exprs(VALUES)
    )
