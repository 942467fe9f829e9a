"""Parse station collector logs, whose lines have the format ``timestamp, LEVEL, logger, message``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import full_match
from airledger.functions.times import parse_timestamp
from airledger.operators.columns import compute_once

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
START_MARKER = "== Start"
ENTRY_COLUMNS = ("station_id", "seq", "dtm", "log_level", "logger", "message")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Add ``dtm``, ``log_level``, ``logger`` and ``message``; all are null if the line is not a valid log entry."""
    parts = F.col("_pieces")
    is_entry = (F.size(parts) == 4) & full_match(F.get(parts, 1), "[A-Za-z]+")
    split_df = lines.withColumn("_pieces", F.split("line_text", ", ", 4))
    return compute_once(
        split_df, _parts=parts, dtm=F.when(is_entry, parse_timestamp(F.get(parts, 0)))
    ).selectExpr(
        *lines.columns,
        "dtm",
        "if(dtm is null, null, upper(_parts[1])) as log_level",
        "if(dtm is null, null, _parts[2]) as logger",
        "if(dtm is null, null, _parts[3]) as message",
    )


def entries(lines: DataFrame) -> DataFrame:
    """Return only the valid log entries, with the columns added by :func:`parse_log_entries`."""
    return parse_log_entries(lines).filter("dtm is not null")


def has_min_level(level: str) -> Column:
    """Whether an entry has this level or a higher one. Unknown levels in the log have no rank."""
    if level.upper() not in LEVELS:
        raise ValueError(f"Unknown level {level!r}; choose one of {', '.join(LEVELS)}.")
    return F.col("log_level").isin(*LEVELS[LEVELS.index(level.upper()) :])


def is_start() -> Column:
    """Whether an entry marks a start of the collector."""
    return F.col("message").startswith(START_MARKER)
