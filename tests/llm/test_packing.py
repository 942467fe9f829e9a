"""Tests for best-fit sequence packing and its lower bounds against brute-force results."""

import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np

from airledger.llm import packing
from airledger.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)


def _optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(
        _optimal_bin_count(rest, capacity, choice)
        for choice in [*choices, (*loads, first)]
    )


def _validate_sequences(rows: list, capacity: int) -> dict:
    chunks_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)
    for chunks in chunks_by_sequence.values():
        *offsets, end = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and end <= capacity
    return chunks_by_sequence


def test_lower_bound_is_valid_and_tighter_than_volume_bound():
    rng, tighter_count = random.Random(0), 0
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = packing.lower_bound(np.array(lengths), capacity)
        volume_bound = -(-sum(lengths) // capacity)
        assert volume_bound <= bound <= _optimal_bin_count(lengths, capacity)
        tighter_count += bound > volume_bound
    assert tighter_count > 30
    assert packing.lower_bound(np.array([34] * 10), 100) == 5


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    lengths = [random.Random(n).randint(1, 50) for n in range(500)]
    loads = defaultdict(int)
    for length, bin_id in zip(lengths, packing.best_fit(lengths, 50)):
        assert (
            max((load for load in loads.values() if load + length <= 50), default=0)
            == loads[bin_id]
        )
        loads[bin_id] += length


def test_every_token_is_packed_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 5000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "piece", "length", "sums"
    )
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs_df, WORD_TOKENIZER, 64, 0),
        64,
        pieces_per_partition=100,
    ).cache()
    token_ids = [[*row, 0] for row in reference_token_ids(WORD_TOKENIZER, texts)]
    assert sorted(row[:5] for row in packed_df.collect()) == [
        (
            doc_id,
            start // 64,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for doc_id, row in enumerate(token_ids)
        for start, chunk in (
            (start, row[start : start + 64]) for start in range(0, len(row), 64)
        )
    ]
    assert {
        row.sequence_id: row.ids
        for row in packing.sequences(packed_df, docs_df, WORD_TOKENIZER, 0).collect()
    } == {
        sequence_id: [
            token
            for row in chunks
            for token in token_ids[row.doc_id][row.start : row.start + row.length]
        ]
        for sequence_id, chunks in _validate_sequences(packed_df.collect(), 64).items()
    }


def test_exchanges_reduce_sequence_count_and_keep_partition_stats_correct(spark):
    rng = random.Random(0)
    rows = [(2**60 + n, 0, 0, rng.randint(20, 45), n) for n in range(400)] + [
        (None, 0, 0, 30, 0)
    ] * 2
    chunks_df = spark.createDataFrame(
        rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    baseline, exchanged = (
        packing.pack_chunks(chunks_df, 100, 40, exchanges).collect()
        for exchanges in (0, 2)
    )
    assert len(_validate_sequences(exchanged, 100)) < len(
        _validate_sequences(baseline, 100)
    )
    assert sorted((row[:5] for row in exchanged), key=str) == sorted(rows, key=str)
    for partition in {row.partition for row in exchanged}:
        partition_rows = [row for row in exchanged if row.partition == partition]
        expected_stats = len(
            _validate_sequences(partition_rows, 100)
        ), packing.lower_bound(np.array([row.length for row in partition_rows]), 100)
        assert {(row.n_sequences, row.lower_bound) for row in partition_rows} == {
            expected_stats
        }
    assert set(packing.pack_chunks(chunks_df.repartition(5), 100, 40).collect()) == set(
        exchanged
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        packing.pack_chunks(
            packing.chunk_documents(documents(spark, []), WORD_TOKENIZER, 64, 0), 64
        ).collect()
        == []
    )
