"""Compressed binary files of token ids, sorted by ascending ``doc_id``.

A dataset is a folder of files ``ids/000000.ids``, ``ids/000001.ids``, ... and a Parquet table ``blocks``
that records each block's location. A file is a sequence of blocks that can be validated and decoded
independently. A block holds complete documents and has the following little-endian layout:

- ``IDS1``, then as unsigned 32-bit integers the vocabulary size, the document count, the number of
  documents with a null ``doc_id``, the index size, and the CRC-32 of the uncompressed token ids;
- the index: zlib-compressed 64-bit integers, the delta-encoded document ids followed by the lengths;
- the token ids, encoded by :mod:`airledger.llm.range_coder`;
- the CRC-32 of all the above.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.llm import range_coder
from airledger.llm.texts import RaggedArray, slices, sanitize_text
from airledger.llm.tokenizing import TokenizerFile, ids_crc32, append_end_id
from airledger.session import resolve_shared_path
from airledger.sinks.files import replacing

_MAGIC = b"IDS1"
_HEADER = "<4s5I"
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["file_no", "offset", "size", "n_ids"], pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)
_FILES_PER_GROUP = 1024


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    documents_per_file: int = 40_000,
    ids_per_block: int = 2**22,
) -> None:
    """Write the token ids of each full ``text``, followed by ``end_id``, to a new folder.

    A null or empty text produces only ``end_id``. Rows are sorted by ``doc_id``, nulls first, with ties
    broken by text. Other columns are not stored. Empty input produces a dataset with no token files.

    Each task streams one range partition into one file, which is renamed into place only once complete, so
    task retries are safe. A block ends with the document that brings it to at least ``ids_per_block`` ids.
    """
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile(tokenizer)
    root = resolve_shared_path(spark, folder)
    vocab_size = max(*tokenizer_file.load().get_vocab().values(), end_id) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_no = TaskContext.get().partitionId()
        encode = tokenizer_file.encoder()
        block_metadata = []
        chunks = (
            batch[row_slice]
            for batch in chain([first_batch], batches)
            for row_slice in slices(batch["text"])
        )
        encoded = chain.from_iterable(
            zip(
                chunk["doc_id"].to_pylist(),
                append_end_id(encode(chunk["text"]), end_id).rows(),
            )
            for chunk in chunks
        )
        with replacing(root, _file_name(file_no)) as output:
            for doc_ids, ids in _split_into_blocks(encoded, ids_per_block):
                offset = output.tell()
                block_metadata.append(
                    (
                        file_no,
                        offset,
                        output.write(pack_block(doc_ids, ids, vocab_size)),
                        len(ids.values),
                    )
                )
        yield pa.record_batch(list(zip(*block_metadata)), schema=_BLOCK_SCHEMA)

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    n_files = max(
        spark.sparkContext.defaultParallelism,
        -(-documents.count() // documents_per_file),
    )
    sorted_df = texts_df.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_BLOCK_SCHEMA)
    ).write.parquet(f"{root}/blocks")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the document's global token offset. Blocks are decoded in parallel, and a corrupt block
    fails the job with :class:`CorruptBlockError`.
    """
    root = folders.qualified(spark, folder)
    schema = (
        _DOCUMENT_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _DOCUMENT_SCHEMA
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = folders.get_arrow_filesystem(
                f"{root}/{_file_name(block['file_no'])}"
            )
            with file_system.open_input_file(path) as source:
                content = source.read_at(block["size"], block["offset"])
            doc_ids, ids = unpack_block(content, f"{path} at byte {block['offset']}")
            columns = [
                doc_ids,
                block["start"] + ids.bounds[:-1],
                ids.lengths,
                list(map(ids_crc32, ids.rows())),
            ]
            yield pa.record_batch(
                [*columns, ids.to_arrow()] if with_ids else columns, schema=schema
            )

    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{root}/blocks"
    )
    n_partitions = max(spark.sparkContext.defaultParallelism, blocks.count() // 4)
    partitioned_blocks = _with_start_offsets(blocks).repartition(
        n_partitions, "file_no", "offset"
    )
    return partitioned_blocks.mapInArrow(read_blocks, from_arrow_schema(schema))


def pack_block(doc_ids: list[int | None], ids: RaggedArray, vocabulary: int) -> bytes:
    """Serialize one block. Documents with a null ``doc_id`` must come first."""
    filled_doc_ids = np.array([doc_id or 0 for doc_id in doc_ids], np.int64)
    index = zlib.compress(
        np.concatenate([np.diff(filled_doc_ids, prepend=0), ids.lengths]).astype("<i8")
    )
    header_fields = (
        vocabulary,
        len(doc_ids),
        doc_ids.count(None),
        len(index),
        ids_crc32(ids.values),
    )
    content = (
        struct.pack(_HEADER, _MAGIC, *header_fields)
        + index
        + range_coder.encode(ids.values, vocabulary)
    )
    return content + zlib.crc32(content).to_bytes(4, "little")


def unpack_block(
    block: bytes, location: str = "the given bytes"
) -> tuple[pa.Array, RaggedArray]:
    """Validate and deserialize one block, returning its document ids and token ids."""
    content = block[:-4]
    if not content.startswith(_MAGIC) or zlib.crc32(content) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError(f"The block in {location} is damaged.")
    _, vocab_size, n_docs, n_null_ids, index_size, checksum = struct.unpack_from(
        _HEADER, content
    )
    payload_start = struct.calcsize(_HEADER) + index_size
    index = zlib.decompress(content[payload_start - index_size : payload_start])
    deltas, lengths = np.frombuffer(index, "<i8").reshape(2, n_docs)
    ids = range_coder.decode(content[payload_start:], int(lengths.sum()), vocab_size)
    if ids_crc32(ids) != checksum:
        raise CorruptBlockError(
            f"The block in {location} decodes to other ids than were written."
        )
    return pa.array(
        np.cumsum(deltas), mask=np.arange(n_docs) < n_null_ids
    ), RaggedArray.of_lengths(ids, lengths)


def _file_name(file_no: int) -> str:
    return f"ids/{file_no:06d}.ids"


def _split_into_blocks(
    encoded: Iterator[tuple[int | None, np.ndarray]], ids_per_block: int
) -> Iterator[tuple[list, RaggedArray]]:
    doc_ids, rows, n_ids = [], [], 0
    for doc_id, ids in encoded:
        doc_ids.append(doc_id)
        rows.append(ids)
        n_ids += len(ids)
        if n_ids >= ids_per_block:
            yield doc_ids, RaggedArray.of_lengths(
                np.concatenate(rows), list(map(len, rows))
            )
            doc_ids, rows, n_ids = [], [], 0
    if rows:
        yield doc_ids, RaggedArray.of_lengths(
            np.concatenate(rows), list(map(len, rows))
        )


def _with_start_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's global token offset, using a two-level prefix sum across and within file groups."""
    blocks = blocks.withColumn("file_group", F.expr(f"file_no div {_FILES_PER_GROUP}"))
    group_totals = blocks.groupBy("file_group").agg(F.sum("n_ids").alias("n_ids"))
    group_offset = F.sum("n_ids").over(Window.orderBy("file_group")) - F.col("n_ids")
    local_offset = F.sum("n_ids").over(
        Window.partitionBy("file_group").orderBy("file_no", "offset")
    ) - F.col("n_ids")
    joined_df = blocks.join(
        group_totals.select("file_group", group_offset.alias("start")), "file_group"
    )
    return joined_df.select(
        "file_no", "offset", "size", (F.col("start") + local_offset).alias("start")
    )
