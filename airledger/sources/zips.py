"""Extract text from zip archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.functions.text import split_lines

# File name prefix and suffix for each instrument.
MEMBER_NAMES = {
    "ozone": ("49i-", ".dat"),
    "aurora": ("aurora3000-", ".csv"),
    "ae31": ("ae31-", ".csv"),
}

_MEMBERS_ARROW_SCHEMA = pa.schema(
    {
        "station_id": pa.int64(),
        "file_path": pa.string(),
        "readable": pa.bool_(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "text": pa.string(),
    }
)
_CHARACTERS_PER_BATCH = 2**19


def unzip(staged_files: DataFrame, from_paths: bool = False) -> DataFrame:
    """Extract zip archives into one row per member, with its content in ``text``.

    An archive with any corruption yields a single row with ``readable`` set to false. ``member_no`` is null
    for that row, and for the single row produced by an empty archive.

    With ``from_paths``, each archive is read from ``file_path`` during extraction and skipped if it is missing. This
    avoids a second Python worker for reading ``zip_bytes`` and keeps one archive in memory instead of a whole batch.
    """
    if from_paths:
        zips = staged_files.select("station_id", "file_path")
    else:
        zips = staged_files.where("zip_bytes is not null").select(
            "station_id", "file_path", "zip_bytes"
        )
    return zips.mapInArrow(_unzip_batches, from_arrow_schema(_MEMBERS_ARROW_SCHEMA))


def explode_lines_outer(members: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per line. Rows with null text or no lines are kept with a null ``line_no``."""
    passthrough_cols = [name for name in members.columns if name != "text"]
    with_lines = members.withColumn("lines", split_lines("text"))
    exploded = with_lines.selectExpr(
        *passthrough_cols, "posexplode_outer(lines) as (position, line_text)"
    )
    return exploded.selectExpr(
        *passthrough_cols, "position + 1 as line_no", "line_text"
    )


def explode_member_lines(members: DataFrame) -> DataFrame:
    """Explode each member into one row per line."""
    return explode_lines_outer(members.drop("readable")).where("line_no is not null")


def is_instrument_member(instrument: str) -> Column:
    """Return whether ``member_name`` matches the naming pattern of the instrument's hourly files."""
    prefix, suffix = MEMBER_NAMES[instrument]
    return F.col("member_name").startswith(prefix) & F.col("member_name").endswith(
        suffix
    )


def unreadable(members: DataFrame) -> DataFrame:
    """Return the archives that could not be extracted."""
    return members.where("not readable").selectExpr(
        "station_id", "file_path", "'unreadable_zip' as reason"
    )


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, num_chars = [], 0
    for batch in batches:
        for staged_file in batch.to_pylist():
            content = (
                staged_file.pop("zip_bytes")
                if "zip_bytes" in staged_file
                else folders.read_in_task(staged_file["file_path"])
            )
            for member in () if content is None else _extract_members(content):
                rows.append(staged_file | member)
                num_chars += len(member.get("text", "")) + len(staged_file["file_path"])
            if num_chars > _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _MEMBERS_ARROW_SCHEMA)
                rows, num_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, _MEMBERS_ARROW_SCHEMA)


def _extract_members(content: bytes) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            files = [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except MemoryError:
        raise
    except Exception:
        # Corruption raises many different exception types, depending on its location and the compression method.
        return [{"readable": False}]
    return [
        {
            "readable": True,
            "member_no": member_no,
            "member_name": name,
            "text": data.decode("utf-8", "replace"),
        }
        for member_no, (name, data) in enumerate(files, 1)
    ] or [{"readable": True}]
