"""Read and write web pages as WARC files. Writes one gzip member per record; also reads uncompressed files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.llm.texts import sanitize_text
from airledger.session import resolve_shared_path
from airledger.sinks.files import replacing
from airledger.sources.listing import list_files

_GZIP_START, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
)
_READ_BYTES = 4 * 2**20
_STEP_BYTES = 8192
_RANGE_BYTES = 2**16
_RECORDS_PER_BATCH = 256
_WARC_HEADER_PATTERN = re.compile(
    rb"(?is)WARC/[0-9.]+(?:\r\n.*?)??\r\nContent-Length:[ \t]*([0-9]{1,18})(?:[ \t\r].*)?"
)
_PAGE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "readable": pa.bool_(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
    }
)


class Extent(NamedTuple):
    """A byte range of a file and the SHA-256 of its stored bytes. Holds one ``record``, or None if corrupt."""

    offset: int
    length: int
    digest: bytes
    record: bytes | None

    def field(self, name: str) -> str | None:
        """Return the value of a WARC header field, or None if it is missing."""
        header = (self.record or b"").partition(_BLANK_LINE)[0]
        match = re.search(rb"(?im)^%b:[ \t]*([^\r\n]*)" % name.encode(), header)
        return match[1].decode(errors="replace") if match else None

    @property
    def page_id(self) -> int | None:
        raw_id = self.field("Page-ID") or ""
        return (
            int(raw_id)
            if re.fullmatch("-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
            else None
        )


def write_warc(
    pages_df: DataFrame,
    replicas: Sequence[str],
    captured_at: datetime | None = None,
    bytes_per_file: int = 2**30,
) -> None:
    """Write a response record for each ``page_id``, ``url`` and ``html``, producing byte-identical replicas.

    Null HTML becomes an empty body, and a null ID or URL omits that header field. Control characters and spaces in
    URLs are percent-encoded. Duplicate rows are all written, other columns are ignored, and empty input produces no
    files. Does not shuffle: each task streams its rows into files that get their final names only once complete.
    """
    spark = pages_df.sparkSession
    roots = [resolve_shared_path(spark, replica) for replica in replicas]
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    for root in roots:
        if folders.list_directory(spark, root):
            raise FileExistsError(f"{root} is not empty.")
        folders.create(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        members = (
            zlib.compress(_build_response_record(*row, date), wbits=_GZIP_WINDOW)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            )
            with ExitStack() as stack:
                outputs = [stack.enter_context(replacing(root, name)) for root in roots]
                for member in chain([first_member], members):
                    for output in outputs:
                        output.write(member)
                    if outputs[0].tell() >= bytes_per_file:
                        break
        yield from ()

    body = sanitize_text("html").cast("binary").alias("body")
    records_df = pages_df.select("page_id", F.make_valid_utf8("url").alias("url"), body)
    records_df.mapInArrow(write_files, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file``, ``offset``, ``page_id``, ``url`` and ``html`` of each response record under a folder.

    Bodies are decoded as UTF-8, replacing invalid bytes with U+FFFD. Each corrupt byte range produces one row with
    ``readable`` set to false, and reading resumes at the next record.
    """
    root = folders.qualified(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        rows = (
            _to_page_row(file, extent)
            for file in files
            for extent in iter_extents(f"{root}/{file}")
            if extent.record is None or extent.field("WARC-Type") == "response"
        )
        for row_batch in batched(rows, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*row_batch)), schema=_PAGE_SCHEMA)

    archives_df = list_replica_files(spark, folder).where(
        "path ilike any ('%.warc', '%.warc.gz')"
    )
    return archives_df.mapInArrow(read_files, from_arrow_schema(_PAGE_SCHEMA))


def list_replica_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under a folder, with the fully qualified ``path`` and the relative path as ``file``."""
    relative_path_expr = (
        f"substr(path, {len(folders.qualified(spark, folder)) + 2}) as file"
    )
    return list_files(spark, folder).selectExpr("path", relative_path_expr)


def iter_extents(path: str) -> Iterator[Extent]:
    """Stream a file's records and corrupt byte ranges in order, without loading the whole file into memory.

    Files not named ``*.warc`` or ``*.warc.gz`` are split into 64 KiB ranges, each treated as an empty record.
    """
    file_system, location = folders.get_arrow_filesystem(path)
    name = path.lower()
    reader_cls = (
        _GzipReader
        if name.endswith(".warc.gz")
        else _PlainReader if name.endswith(".warc") else _Reader
    )
    with file_system.open_input_file(location) as source:
        reader, offset = reader_cls(source), 0
        while offset < source.size():
            extent = reader.record_at(offset) or reader.damage_at(offset)
            yield extent
            offset += extent.length


class _Reader:
    start_mark = b""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._start = 0
        self._buffer = b""

    def _read(self, offset: int, length: int = _STEP_BYTES) -> bytes:
        if offset < self._start or min(offset + length, self._size) > self._start + len(
            self._buffer
        ):
            read_size = min(max(_READ_BYTES, length), self._size - offset)
            self._start, self._buffer = offset, self._source.read_at(read_size, offset)
        return self._buffer[offset - self._start : offset - self._start + length]

    def record_at(self, offset: int) -> Extent | None:
        chunk = self._read(offset, _RANGE_BYTES)
        return Extent(offset, len(chunk), hashlib.sha256(chunk).digest(), b"")

    def damage_at(self, offset: int) -> Extent:
        """Return the corrupt byte range from ``offset`` up to the next valid record."""
        digest, end = hashlib.sha256(), offset
        while (chunk := self._read(end)) and not (end > offset and self.record_at(end)):
            # A start marker may span a chunk boundary, so the chunk's trailing bytes are scanned again.
            marker_index = chunk.find(self.start_mark, 1)
            step = (
                marker_index
                if marker_index > 0
                else max(len(chunk) - len(self.start_mark), 1)
            )
            digest.update(chunk[:step])
            end += step
        return Extent(offset, end - offset, digest.digest(), None)


class _GzipReader(_Reader):
    start_mark = _GZIP_START

    def record_at(self, offset: int) -> Extent | None:
        """Return the record at ``offset`` if it decompresses completely and passes its CRC check."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        digest = hashlib.sha256()
        parts = []
        end = offset
        while not decompressor.eof and (chunk := self._read(end)):
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            bytes_consumed = len(chunk) - len(decompressor.unused_data)
            digest.update(chunk[:bytes_consumed])
            end += bytes_consumed
        record = b"".join(parts)
        is_valid = decompressor.eof and record.startswith(b"WARC/")
        return (
            Extent(offset, end - offset, digest.digest(), record) if is_valid else None
        )


class _PlainReader(_Reader):
    start_mark = b"WARC/"

    def record_at(self, offset: int) -> Extent | None:
        """Return the record at ``offset`` if its end matches the Content-Length in its header."""
        if self._read(offset, len(self.start_mark)) != self.start_mark:
            return None
        length = _STEP_BYTES
        while (
            _BLANK_LINE not in (prefix := self._read(offset, length))
            and length < _READ_BYTES
        ):
            length *= 2
        if not (
            header_match := _WARC_HEADER_PATTERN.fullmatch(
                prefix.partition(_BLANK_LINE)[0]
            )
        ):
            return None
        length = header_match.end() + int(header_match[1]) + 2 * len(_BLANK_LINE)
        if offset + length > self._size or not self._read(
            offset + length - len(_BLANK_LINE)
        ).startswith(_BLANK_LINE):
            return None
        record = self._read(offset, length)
        return Extent(offset, length, hashlib.sha256(record).digest(), record)


def _build_response_record(
    page_id: int | None, url: str | None, body: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(body).hexdigest()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP_HEADER) + len(body),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, _HTTP_HEADER, body, _BLANK_LINE])


def _to_page_row(file: str, extent: Extent) -> tuple:
    if extent.record is None:
        return file, extent.offset, False, None, None, None
    response = extent.record.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)
    html = response.partition(_BLANK_LINE)[2].decode(errors="replace")
    return (
        file,
        extent.offset,
        True,
        extent.page_id,
        extent.field("WARC-Target-URI"),
        html,
    )
