"""Pack documents into training sequences using a plan fitted to their length histogram."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm import window_plans
from airledger.llm.tables import broadcast_if_small, checkpoint_small_table
from airledger.llm.texts import Kernel, with_text_columns
from airledger.llm.tokenizing import TokenizerFile, append_end_id
from airledger.session import resolve_output_folder

FITTED = "least_squares"
GREEDY = "greedy"
CUT = "cut"

_ID_BYTES = 4
_NUM_SALTS = 1024
_MAX_BROADCAST_PIECES = 200_000
_PLACEMENT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "placed_by",
]
# Positions are token offsets into the concatenation of all windows. A slot places chunks of one `length`, starting
# at `first_rank`, in runs of `abreast` adjacent chunks every `stride` tokens.
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "pieces", "first_position", "abreast", "stride"],
        pa.int64(),
    )
    | {"placed_by": pa.string()}
)
_MODEL_INPUT_SCHEMA = pa.schema(
    {"sequence_id": pa.int64()}
    | dict.fromkeys(["input_ids", "segment_ids", "position_ids"], pa.list_(pa.int32()))
)


@dataclass(frozen=True)
class WindowConfig:
    """Per-sequence limits: ``capacity`` tokens, ``depth`` chunks in the fitted plan, ``max_padding`` pad tokens."""

    capacity: int = 2048
    depth: int = 3
    max_padding: int = 8

    def padding(self, n_tokens: int) -> int:
        """Return the padding needed to reach capacity, or 0 if the sequence length is a power of two."""
        return 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens


@dataclass(frozen=True)
class PackingResult:
    """A packed corpus: chunk placements (``placed``), their token ids (``ids``) and the config (``windows``)."""

    placed: DataFrame
    ids: DataFrame
    windows: WindowConfig

    def pieces(self) -> DataFrame:
        """Return each chunk's document position, checksum, sequence position and packing stage."""
        split_chunks = self._with_ids(
            broadcast_if_small(self.placed.where("is_part"), _MAX_BROADCAST_PIECES)
        )
        checksummed = split_chunks.withColumn("ids_crc32", F.crc32("ids"))
        return (
            self.placed.where("not is_part")
            .select(_PLACEMENT_COLUMNS)
            .unionByName(checksummed.select(_PLACEMENT_COLUMNS))
        )

    def sequences(self) -> DataFrame:
        """Return training rows: ``sequence_id``, ``ids`` as little-endian 32-bit integers, and chunk ``offsets``."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
        concatenated_ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        grouped = self._with_ids(self.placed).groupBy("sequence_id").agg(parts)
        return grouped.select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )

    def model_inputs(self, pad_id: int) -> DataFrame:
        """Return the sequences as model inputs, with ``input_ids`` padded with ``pad_id`` per the window config.

        ``segment_ids`` number the chunks of a sequence from 1, so attention can be restricted to each chunk.
        ``position_ids`` restart at 0 for each chunk. Both are 0 at padding positions.
        """
        return self.sequences().mapInArrow(
            partial(_pad_sequences, self.windows, pad_id),
            from_arrow_schema(_MODEL_INPUT_SCHEMA),
        )

    def _with_ids(self, placements: DataFrame) -> DataFrame:
        sliced_ids = F.expr(
            f"substring(ids, int(skipped) * {_ID_BYTES} + 1, int(length) * {_ID_BYTES})"
        )
        return self.ids.join(placements, "piece_id").withColumn("ids", sliced_ids)


def pack_by_histogram(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    windows: WindowConfig = WindowConfig(),
) -> PackingResult:
    """Tokenize each full ``text``, append ``end_id``, and pack the result so every token is in exactly one chunk.

    Documents longer than a window are first split into full windows and a remainder. Packing then runs in three
    stages, recorded in ``placed_by``:

    * ``least_squares``: use combinations of a few lengths that fill a window exactly, with repeat counts from a
      non-negative least squares fit to the length histogram.
    * ``greedy``: pack the chunks left over after rounding using best-fit decreasing.
    * ``cut``: concatenate the chunks of windows that would still exceed the padding limit and split them at window
      boundaries. The final window is split into power-of-two lengths.

    Only the histogram is collected to the driver, and placement shuffles lengths rather than token ids. Chunks of equal
    length are ordered by a hash of their source, so the result is independent of row order. A null or empty text yields
    only ``end_id``. Null and duplicate ``doc_id`` values are preserved, duplicate rows are each packed, and other
    columns are dropped.
    """
    chunks = _materialize_chunks(documents, tokenizer, end_id, windows.capacity)
    chunk_sizes = chunks.drop("ids").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(_NUM_SALTS))
    )
    histogram = np.zeros(windows.capacity + 1, np.int64)
    for length, count in chunk_sizes.groupBy("length").count().collect():
        histogram[length] = count
    slots = pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, slot)) for slot in _slots(histogram, windows)],
        _SLOT_SCHEMA,
    )
    # Safe to broadcast: the plan has only a few slots per chunk length, regardless of corpus size.
    slot_candidates = _rank_within_length(chunk_sizes).join(
        F.broadcast(documents.sparkSession.createDataFrame(slots)), "length"
    )
    positioned = (
        slot_candidates.withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where("nth >= 0 and nth < pieces")
        .withColumn(
            "position",
            F.expr(
                "first_position + nth div abreast * stride + nth % abreast * length"
            ),
        )
    )
    placements = _split_at_boundaries(
        positioned, windows.capacity, _last_window_boundaries(slots, windows)
    )
    return PackingResult(
        checkpoint_small_table(placements), chunks.select("piece_id", "ids"), windows
    )


def _pad_sequences(
    windows: WindowConfig, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_inputs(id_bytes: bytes, offsets: list[int]) -> list[np.ndarray]:
        ids = np.frombuffer(id_bytes, "<u4")
        chunk_indices = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(ids))
        )
        columns = np.zeros((3, len(ids) + windows.padding(len(ids))), np.int32)
        columns[0] = pad_id
        columns[:, : len(ids)] = (
            ids,
            chunk_indices + 1,
            np.arange(len(ids)) - np.take(offsets, chunk_indices),
        )
        return list(columns)

    for batch in filter(len, batches):
        rows = map(build_inputs, batch["ids"].to_pylist(), batch["offsets"].to_pylist())
        yield pa.record_batch(
            [batch["sequence_id"], *map(list, zip(*rows))], schema=_MODEL_INPUT_SCHEMA
        )


def _materialize_chunks(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize the texts once and write a table of chunks of at most ``capacity`` tokens, keyed by ``piece_id``."""
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile(tokenizer)

    def make_kernel() -> Kernel:
        encode = tokenizer_file.encoder()

        def split_into_chunks(row: np.ndarray) -> list[bytes]:
            return [
                row[start : start + capacity].astype("<u4").tobytes()
                for start in range(0, len(row), capacity)
            ]

        def tokenize_and_chunk(texts: pa.StringArray) -> tuple:
            ids = append_end_id(encode(texts), end_id)
            return ids.lengths, list(map(split_into_chunks, ids.rows()))

        return tokenize_and_chunk

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    chunks = (
        with_text_columns(
            texts, "doc_tokens bigint, windows array<binary>", make_kernel
        )
        .selectExpr("doc_id", "doc_tokens", "posexplode(windows) as (window_no, ids)")
        .selectExpr(
            "monotonically_increasing_id() as piece_id",
            "doc_id",
            "doc_tokens",
            f"bigint(window_no) * {capacity} as start",
            f"length(ids) div {_ID_BYTES} as length",
            "crc32(ids) as ids_crc32",
            "ids",
        )
    )
    path = resolve_output_folder(spark, None, "token_pieces")
    # Use zstd: half of the bytes are zero, and only a codec with entropy coding takes advantage of that.
    chunks.write.option("parquet.block.size", 16 * 2**20).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(chunks.schema).parquet(path)


def _slots(histogram: np.ndarray, windows: WindowConfig) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows covering every chunk in the histogram, with the ``CUT`` slots last."""
    combinations = window_plans.enumerate_exact_packings(histogram > 0, windows.depth)
    fitted, residual = window_plans.round_repeat_counts(
        combinations, window_plans.fit_repeat_counts(combinations, histogram), histogram
    )
    greedy = [
        pattern
        for pattern in window_plans.pack_best_fit_decreasing(residual)
        if windows.padding(pattern.tokens) <= windows.max_padding
    ]
    assigned, position = Counter(), 0
    for placed_by, patterns in ((FITTED, fitted), (GREEDY, greedy)):
        for contents, repeats in patterns:
            offset = 0
            for length, count in contents:
                yield length, assigned[
                    length
                ], repeats * count, position + offset, count, windows.capacity, placed_by
                assigned[length] += repeats * count
                offset += length * count
            position += repeats * windows.capacity
    for length in np.flatnonzero(histogram)[::-1].tolist():
        if remaining := int(histogram[length]) - assigned[length]:
            yield length, assigned[length], remaining, position, 1, length, CUT
            position += remaining * length


def _last_window_boundaries(slots: pa.Table, windows: WindowConfig) -> list[int]:
    """Return the positions that split the last ``CUT`` window into powers of two if it exceeds the padding limit."""
    cut_slots = [slot for slot in slots.to_pylist() if slot["placed_by"] == CUT]
    end = max(
        (
            slot["first_position"] + slot["pieces"] * slot["length"]
            for slot in cut_slots
        ),
        default=0,
    )
    n_tokens = end % windows.capacity
    if windows.padding(n_tokens) <= windows.max_padding:
        return []
    powers = [
        1 << bit
        for bit in reversed(range(n_tokens.bit_length()))
        if n_tokens >> bit & 1
    ]
    return [end - n_tokens + boundary for boundary in accumulate(powers[:-1])]


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length, using salting to avoid skew on common lengths."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets = (
        chunks.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "start", "ids_crc32", "piece_id"
    )
    numbered = chunks.withColumn("place", F.row_number().over(salt_window)).join(
        offsets, ["length", "salt"]
    )
    return numbered.withColumn("rank", F.col("earlier") + F.col("place") - 1)


def _split_at_boundaries(
    chunks: DataFrame, capacity: int, last_boundaries: list[int]
) -> DataFrame:
    """Split chunks at sequence boundaries by global ``position``, returning one row per sequence a chunk overlaps."""
    begin = F.col("position")
    end = F.col("position") + F.col("length")
    extra_boundaries = F.lit(last_boundaries).cast("array<bigint>")

    def window_start(position: Column) -> Column:
        return position - position % capacity

    boundaries = F.filter(
        F.array_prepend(extra_boundaries, window_start(begin) + capacity),
        lambda pos: (pos > begin) & (pos < end),
    )
    spans = F.arrays_zip(
        F.array_prepend(boundaries, begin).alias("left"),
        F.array_append(boundaries, end).alias("right"),
    )
    left = F.col("left")
    preceding_boundaries = F.filter(extra_boundaries, lambda boundary: boundary <= left)
    return chunks.select("*", F.inline(spans)).select(
        "piece_id",
        "doc_id",
        "doc_tokens",
        "ids_crc32",
        "placed_by",
        (left - begin).alias("skipped"),
        (F.col("start") + left - begin).alias("start"),
        (F.col("right") - left).alias("length"),
        (F.col("right") - left < chunks["length"]).alias("is_part"),
        (F.expr(f"left div {capacity}") + F.size(preceding_boundaries)).alias(
            "sequence_id"
        ),
        (
            left - F.greatest(window_start(left), F.array_max(preceding_boundaries))
        ).alias("offset"),
    )
