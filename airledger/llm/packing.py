"""Pack documents into training sequences using best-fit decreasing, with lower bounds on the bin count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.tables import checkpoint_small_table
from airledger.llm.texts import Kernel, with_text_columns
from airledger.llm.tokenizing import TokenizerFile, ids_crc32, append_end_id
from airledger.session import cut_lineage

_CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PLACEMENT_COLUMNS = ["partition", "bin", "offset", "n_sequences", "lower_bound"]
_PACKED_SCHEMA = pa.schema(
    dict.fromkeys([*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS], pa.int64())
    | {"piece": pa.int32()}
)
# Partitions are paired within groups of this size, so the pairing step is itself distributed across tasks.
_NEIGHBOURHOOD_SIZE = 64
_STAIRCASES = 20


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids_crc32``. Only a document's
    last chunk may be shorter than ``capacity``. A null or empty text yields one chunk containing only ``end_id``.
    Null and duplicate ``doc_id`` values are passed through, and other columns are dropped.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)

    def make_kernel() -> Kernel:
        encode = tokenizer_file.encoder()

        def compute_lengths_and_checksums(texts: pa.StringArray) -> tuple:
            ids = append_end_id(encode(texts), end_id)
            chunks_per_doc = (
                (
                    row[start : start + capacity]
                    for start in range(0, len(row), capacity)
                )
                for row in ids.rows()
            )
            return ids.lengths, [
                list(map(ids_crc32, chunks)) for chunks in chunks_per_doc
            ]

        return compute_lengths_and_checksums

    token_stats = with_text_columns(
        documents.select("doc_id", "text"),
        "n_ids bigint, sums array<bigint>",
        make_kernel,
    )
    start = F.col("piece").cast("bigint") * capacity
    return (
        token_stats.selectExpr(
            "bigint(doc_id) as doc_id",
            "n_ids",
            "posexplode(sums) as (piece, ids_crc32)",
        )
        .withColumns(
            {"start": start, "length": F.least(F.col("n_ids") - start, F.lit(capacity))}
        )
        .select(_CHUNK_COLUMNS)
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    pieces_per_partition: int = 32_768,
    max_repack_rounds: int = 2,
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Chunks are hashed into partitions of bounded size, and each partition is packed using best-fit decreasing. Every
    row includes its ``partition``'s ``n_sequences`` and a ``lower_bound`` on that count for any packing.
    Partitions above their lower bound are then paired, for up to ``max_repack_rounds`` rounds. Each pair repacks the
    chunks of its partially filled sequences together and keeps the result if it uses fewer sequences.

    Ties in length are broken by ``doc_id`` and ``piece``, so the result does not depend on input row order.
    Duplicate rows are each placed. Only token counts are shuffled, never the token ids.
    """
    chunks = cut_lineage(chunks.select(_CHUNK_COLUMNS))
    n_partitions = max(-(-chunks.count() // pieces_per_partition), 1)
    partitioned = chunks.withColumn(
        "partition",
        F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_partitions)),
    )
    packed = _apply_per_group(
        partitioned,
        "partition",
        lambda pdf: _finalize_partition(_assign_bins(pdf, capacity), capacity),
    )
    for attempt in range(min(max_repack_rounds, n_partitions - 1)):
        packed = checkpoint_small_table(packed)
        pairs = checkpoint_small_table(_pair_suboptimal_partitions(packed, attempt))
        if not pairs.count():
            break
        repacked = _apply_per_group(
            packed.join(pairs, "partition"),
            "pair",
            lambda pdf: _repack_partition_pair(pdf, capacity),
        )
        packed = repacked.unionByName(packed.join(pairs, "partition", "left_anti"))
    sequence_id = F.shiftleft("partition", 32) + F.col("bin")
    return packed.select(
        *_CHUNK_COLUMNS,
        sequence_id.alias("sequence_id"),
        "offset",
        "partition",
        "n_sequences",
        "lower_bound",
    )


def sequences(
    placements: DataFrame, documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Build the training rows planned by :func:`pack_chunks`: ``sequence_id``, ``ids`` and the chunk ``offsets``.

    ``doc_id`` must uniquely identify a text. Chunks with a null ``doc_id`` cannot be joined and are dropped.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)

    def make_kernel() -> Kernel:
        encode = tokenizer_file.encoder()
        return lambda texts: [append_end_id(encode(texts), end_id).to_arrow()]

    encoded = with_text_columns(
        documents.select("doc_id", "text"), "ids array<int>", make_kernel
    )
    placements_by_doc = placements.groupBy("doc_id").agg(
        F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias(
            "places"
        )
    )
    return (
        placements_by_doc.join(
            encoded.select("doc_id", "ids").dropDuplicates(["doc_id"]), "doc_id"
        )
        .selectExpr("ids", "inline(places)")
        .withColumn("ids", F.expr("slice(ids, int(start) + 1, int(length))"))
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .selectExpr(
            "sequence_id", "flatten(parts.ids) as ids", "parts.offset as offsets"
        )
    )


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return each item's bin index, placing items in order into the fullest bin that fits, or else a new bin."""
    bins_by_free_space = defaultdict(list)
    assignments = []
    n_bins = 0
    # Bit r is set while some bin has exactly r free slots.
    free_space_mask = 0
    for length in lengths:
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments.append(bin_id)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function rescales lengths so that items that fit in a bin together still do, so the rescaled
    total gives a bound. This takes the maximum over the identity and the Fekete-Schepers staircase functions. For
    each threshold, smaller items are dropped and items larger than ``capacity - threshold`` count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, capacity // 2 + 1) if capacity > 1 else np.array([0])
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    dual_feasible_functions = [(sizes, capacity)]
    for k in range(1, _STAIRCASES + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        dual_feasible_functions.append(
            (np.where(remainders == 0, sizes * k, steps * capacity), k * capacity)
        )
    best_bound = 0
    for scaled_sizes, scaled_capacity in dual_feasible_functions:
        prefix_sums = np.append(0, np.cumsum(counts * scaled_sizes))
        totals = (
            n_large_items * scaled_capacity
            + prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
        )
        best_bound = max(best_bound, -(-int(totals.max()) // scaled_capacity))
    return best_bound


def _apply_per_group(
    df: DataFrame, group_key: str, pack_fn: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        # Use a nullable dtype for doc_id; otherwise nulls would coerce it to float and lose precision.
        pdf = group.to_pandas().assign(
            doc_id=pd.arrays.ArrowExtensionArray(group["doc_id"])
        )
        return pa.Table.from_pandas(
            pack_fn(pdf), _PACKED_SCHEMA, preserve_index=False, nthreads=1
        )

    return df.groupBy(group_key).applyInArrow(
        pack_group, from_arrow_schema(_PACKED_SCHEMA)
    )


def _assign_bins(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    chunks = chunks.sort_values(
        ["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True]
    )
    return chunks.assign(bin=best_fit(chunks["length"].tolist(), capacity))


def _finalize_partition(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber a partition's bins from 0 and add its chunk offsets, sequence count and lower bound."""
    bin_ids, unique_bins = pd.factorize(chunks["bin"], sort=True)
    return chunks.assign(
        bin=bin_ids,
        offset=chunks.groupby("bin")["length"].cumsum() - chunks["length"],
        n_sequences=len(unique_bins),
        lower_bound=lower_bound(chunks["length"].to_numpy(np.int64), capacity),
    )


def _repack_partition_pair(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' partially filled bins together; if that saves a bin, distribute the new bins round-robin."""
    chunks = chunks.sort_values(["partition", "bin", "offset"], ignore_index=True)
    in_partial_bin = (
        chunks.groupby(["partition", "bin"])["length"].transform("sum") < capacity
    )
    repacked = _assign_bins(chunks[in_partial_bin], capacity)
    if repacked["bin"].nunique() >= (chunks[in_partial_bin]["offset"] == 0).sum():
        return chunks
    partition_ids = np.unique(chunks["partition"])
    repacked = repacked.assign(
        partition=partition_ids[repacked["bin"] % len(partition_ids)],
        bin=repacked["bin"] + len(chunks),
    )
    combined = pd.concat([chunks[~in_partial_bin], repacked])
    return pd.concat(
        _finalize_partition(partition, capacity)
        for _, partition in combined.groupby("partition")
    )


def _pair_suboptimal_partitions(packed: DataFrame, attempt: int) -> DataFrame:
    """Assign ``pair`` ids to partitions not proven optimal, omitting unpaired ones. Pairings vary by attempt."""
    candidates = packed.where("n_sequences > lower_bound and bin = 0 and offset = 0")
    group_id = F.expr(f"partition div {_NEIGHBOURHOOD_SIZE}")
    group_window = Window.partitionBy(group_id)
    position = (
        F.row_number().over(
            group_window.orderBy(F.xxhash64("partition", F.lit(attempt)), "partition")
        )
        - 1
    )
    return (
        candidates.select(
            "partition",
            position.alias("place"),
            F.count("*").over(group_window).alias("waiting"),
        )
        .where("place < waiting - waiting % 2")
        .select(
            "partition",
            (group_id * _NEIGHBOURHOOD_SIZE + F.expr("place div 2")).alias("pair"),
        )
    )
