"""Parse command replies from the 49i ozone analyser, including its per-minute records of ten numeric fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import HEX_PATTERN, NUMBER_PATTERN
from airledger.functions.text import (
    full_match,
    has_content,
    normalize_whitespace,
    trim_whitespace,
)
from airledger.functions.times import HOUR_MINUTE_PATTERN, parse_timestamp
from airledger.operators.columns import compute_once

# Header of the hourly files, which also defines the field order of a record.
FILE_HEADER = "pcdate pctime time date flags o3 hio3 cellai cellbi bncht lmpt o3lt flowa flowb pres"
FILE_PREFIX = "49i"
NUMERIC_FIELDS = tuple(FILE_HEADER.split()[5:])
VALUES = ("flags", *NUMERIC_FIELDS)

# Analyser commands: latest record, spot value, buffer size, stored records, and settings.
POLL_COMMAND = "lr00"
SPOT_COMMAND = "o3"
COUNT_COMMAND = "no of lrec"
FETCH_COMMAND_PATTERN = r"lrec \d+ \d+"
SET_COMMAND_PREFIX = "set "
SETTING_COMMANDS = (
    "mode",
    "gas unit",
    "temp comp",
    "pres comp",
    "range",
    "format",
    "avg time",
    "lrec per",
    "lrec format",
    "o3 coef",
    "o3 bkg",
)

_FIELD_PATTERNS = {"flags": HEX_PATTERN} | dict.fromkeys(NUMERIC_FIELDS, NUMBER_PATTERN)
_PLAIN_VALUES_PATTERN = " ".join(_FIELD_PATTERNS.values())
_LABELLED_VALUES_PATTERN = " ".join(
    f"{name} {pattern}" for name, pattern in _FIELD_PATTERNS.items()
)
_RECORD_PATTERN = rf"{HOUR_MINUTE_PATTERN} \d\d-\d\d-\d\d (?:{_PLAIN_VALUES_PATTERN}|{_LABELLED_VALUES_PATTERN})"


def strip_checksum(reply: Column | str = "reply") -> Column:
    """Return the part of a reply before the first ``*``."""
    return F.substring_index(reply, "*", 1)


def tidied(reply: Column | str = "reply", command: Column | str = "cmd") -> Column:
    """Clean a reply by removing the checksum, the echoed command and surrounding whitespace."""
    return trim_whitespace(F.replace(strip_checksum(reply), command))


def get_poll_replies(replies: DataFrame) -> DataFrame:
    """Return the replies to the latest-record poll, with the cleaned text as ``line_text``."""
    return replies.filter(F.col("cmd") == POLL_COMMAND).select(
        "station_id", "seq", "received_at", tidied().alias("line_text")
    )


def prepend_arrival_time(arrival_time: Column | str, record: Column | str) -> Column:
    """Format a cleaned record for storage by prepending its arrival time."""
    return F.concat(F.date_format(arrival_time, "yyyy-MM-dd HH:mm:ss "), record)


def parse_records(df: DataFrame, text: Column | str = "line_text") -> DataFrame:
    """Add ``dtm_instrument``, ``flags`` and the numeric fields; all are null if the text is not a valid record."""
    normalized_text = F.col("_spaced")
    instrument_time = F.try_to_timestamp(
        F.substring_index(normalized_text, " ", 2), F.lit("HH:mm MM-dd-yy")
    )
    parsed_df = compute_once(
        df.withColumn("_spaced", normalize_whitespace(text)),
        dtm_instrument=F.when(
            full_match(normalized_text, _RECORD_PATTERN), instrument_time
        ),
        _tokens=F.split(normalized_text, " "),
    )
    # In a labelled record, each field has two tokens: label and value.
    stride = f"if(dtm_instrument is null, null, (size(_tokens) - 2) div {len(VALUES)})"
    token_exprs = {
        name: f"get(_tokens, int(1 + {n} * _stride))"
        for n, name in enumerate(VALUES, 1)
    }
    return parsed_df.withColumn("_stride", F.expr(stride)).selectExpr(
        *df.columns,
        "dtm_instrument",
        f"bigint(conv({token_exprs['flags']}, 16, 10)) as flags",
        *(f"double({token_exprs[name]}) as {name}" for name in NUMERIC_FIELDS),
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate file lines, adding ``kind``, the host timestamp ``dtm``, record fields and any rejection ``reason``."""
    parts = F.col("_pieces")
    kind = F.when(F.col("line_text").startswith("pcdate"), "header").when(
        has_content("line_text"), "data"
    )
    timestamped_df = lines.withColumn(
        "_pieces", F.split(normalize_whitespace("line_text"), " ", 3)
    ).withColumns(
        {
            "kind": kind.otherwise("blank"),
            "dtm": parse_timestamp(F.array_join(F.slice(parts, 1, 2), " "), " "),
        }
    )
    reason = F.expr("""case when kind != 'data' then null
                when dtm is null then 'bad_stamp'
                when size(_pieces) < 3 then 'no_record'
                when dtm_instrument is null then 'bad_record' end""")
    return (
        parse_records(timestamped_df, F.get(parts, 2))
        .withColumn("reason", reason)
        .drop("_pieces")
    )


def records(checked: DataFrame, *keep: str) -> DataFrame:
    """Return the valid data lines from the output of :func:`check_lines` as typed rows."""
    return checked.filter("kind = 'data' and reason is null").select(
        *keep, "dtm", "dtm_instrument", *VALUES
    )
