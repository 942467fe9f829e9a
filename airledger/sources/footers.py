"""Read column names and Spark SQL type names from Parquet footers without scanning the data."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from airledger import folders
from airledger.sources.files import PARQUET, Source, find_files

_COLUMN_STRUCT = pa.struct({"column_name": pa.string(), "column_type": pa.string()})
_FILE_COLUMNS_SCHEMA = pa.schema(
    {"file_path": pa.string(), "stored_columns": pa.list_(_COLUMN_STRUCT)}
)
# A Parquet file ends with the footer, a 4-byte footer length and these magic bytes.
_MARK, _TRAILER_BYTES = b"PAR1", 8
_FILES_PER_BATCH = 256
# Spark has no unsigned types, so it reads each as the next wider signed type.
_UNSIGNED_SPARK_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


def read_parquet_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each Parquet file's ``stored_columns`` as in ``archive_files``, or null if its footer is unreadable."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"][start : start + _FILES_PER_BATCH].to_pylist()
                yield pa.record_batch(
                    [paths, list(map(_read_footer_columns, paths))],
                    schema=_FILE_COLUMNS_SCHEMA,
                )

    return find_files(spark, source, PARQUET).mapInArrow(
        read_footers, from_arrow_schema(_FILE_COLUMNS_SCHEMA)
    )


def _read_footer_columns(path: str) -> list[tuple[str, str]] | None:
    file_system, location = folders.get_arrow_filesystem(path)
    try:
        with file_system.open_input_file(location) as file:
            return stored_columns(file)
    except FileNotFoundError:
        return None


def stored_columns(file: pa.NativeFile) -> list[tuple[str, str]] | None:
    """Return the name and type of each column using two range reads that skip the data pages."""
    footer_end = file.size() - _TRAILER_BYTES
    trailer = file.read_at(_TRAILER_BYTES, footer_end) if footer_end > 0 else b""
    footer_length = int.from_bytes(trailer.removesuffix(_MARK), "little")
    if not trailer.endswith(_MARK) or footer_length > footer_end - len(_MARK):
        return None
    footer = file.read_at(footer_length, footer_end - footer_length)
    try:
        # Coerce legacy INT96 timestamps to seconds to identify them later; no other Parquet timestamp uses that unit.
        schema = pq.ParquetFile(
            pa.BufferReader(_MARK + footer + trailer), coerce_int96_timestamp_unit="s"
        ).schema_arrow
    except (pa.ArrowException, OSError):
        return None
    return [(field.name, spark_type_name(field.type)) for field in schema]


def spark_type_name(arrow_type: pa.DataType) -> str:
    """Map an Arrow type to its Spark SQL type name, falling back to the Arrow name if Spark cannot read it."""
    if isinstance(arrow_type, pa.BaseExtensionType):
        return spark_type_name(arrow_type.storage_type)
    if pa.types.is_dictionary(arrow_type):
        return spark_type_name(arrow_type.value_type)
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_SPARK_TYPES[arrow_type.bit_width]
    if pa.types.is_timestamp(arrow_type):
        return (
            "timestamp" if arrow_type.tz or arrow_type.unit == "s" else "timestamp_ntz"
        )
    if pa.types.is_map(arrow_type):
        return f"map<{spark_type_name(arrow_type.key_type)},{spark_type_name(arrow_type.item_type)}>"
    if pa.types.is_struct(arrow_type):
        return f"struct<{','.join(f'{field.name}:{spark_type_name(field.type)}' for field in arrow_type)}>"
    if pa.types.is_nested(arrow_type):
        return f"array<{spark_type_name(arrow_type.value_type)}>"
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)
