"""Test least-squares packing: each step against a brute-force reference, and end to end as a lossless round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from airledger.llm import queries, window_plans
from airledger.llm.histogram_packing import CUT, FITTED, WindowConfig, pack_by_histogram
from airledger.llm.tables import read_corpus
from tests.compare import assert_same, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)

TOKENIZER, END = queries.WORD_TOKENIZER, 1


def of_lengths(*lengths: int) -> list[str]:
    return ["a " * (length - 1) for length in lengths]


def random_histogram(seed: int, capacity: int, max_count: int) -> np.ndarray:
    rng = random.Random(seed)
    return np.array(
        [
            0,
            *(
                rng.randint(0, max_count) * (rng.random() < 0.8)
                for _ in range(capacity)
            ),
        ]
    )


def validate_sequences(
    pieces: list, ids_by_doc: dict, config: WindowConfig
) -> dict[int, list[int]]:
    """Assert that the pieces cover all documents and sequences without gaps or overlaps. Return token IDs by sequence."""
    covered, sequences = Counter(), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == covered[piece.doc_id] and piece.length > 0
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            covered[piece.doc_id],
        )
        sequences[piece.sequence_id] += ids
    assert all(
        0 <= config.padding(len(ids)) <= config.max_padding
        for ids in sequences.values()
    )
    return sequences


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_all_exact_packings(depth):
    length_mask = random_histogram(depth, 24, 3) > 0
    lengths = [*np.flatnonzero(length_mask)[::-1].tolist(), 0]
    expected = [
        packing
        for packing in combinations_with_replacement(lengths, depth)
        if sum(packing) == 24
    ]
    assert sorted(
        map(tuple, window_plans.enumerate_exact_packings(length_mask, depth).tolist())
    ) == sorted(expected)


def test_raises_on_too_many_combinations():
    with pytest.raises(ValueError, match="Lower the depth"):
        window_plans.enumerate_exact_packings(np.ones(2049, bool), 5)


@pytest.mark.parametrize("seed", range(8))
def test_least_squares_fit_matches_brute_force_optimum(seed):
    histogram = random_histogram(seed, 9, 50)
    packings = window_plans.enumerate_exact_packings(histogram > 0, 3)
    weights = np.sqrt(np.arange(10) / 9)
    matrix = (
        np.array([np.bincount(packing, minlength=10) for packing in packings]).T
        * weights[:, None]
    )
    target = histogram * weights
    min_loss = target @ target
    for support in (
        subset
        for size in range(1, 10)
        for subset in combinations(range(len(packings)), size)
    ):
        repeats = np.linalg.lstsq(matrix[:, support], target)[0]
        if repeats.min() >= 0:
            min_loss = min(
                min_loss, ((matrix[:, support] @ repeats - target) ** 2).sum()
            )
    fitted = window_plans.fit_repeat_counts(packings, histogram)
    assert fitted.min() >= 0 and (
        (matrix @ fitted - target) ** 2
    ).sum() == pytest.approx(min_loss, abs=1e-6)


@pytest.mark.parametrize("seed", range(5))
def test_histogram_best_fit_decreasing_matches_per_piece_reference(seed):
    histogram = random_histogram(seed, 30, 9)
    bin_loads = []
    for length in np.repeat(np.arange(31), histogram)[::-1]:
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    patterns = window_plans.pack_best_fit_decreasing(histogram)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.windows)
    ) == sorted(bin_loads)


def test_plan_for_trillions_of_pieces_is_compact_and_assigns_each_once():
    histogram = random_histogram(1, 256, 10**11)
    packings = window_plans.enumerate_exact_packings(histogram > 0, 3)
    fitted, residual = window_plans.round_repeat_counts(
        packings, window_plans.fit_repeat_counts(packings, histogram), histogram
    )
    assigned_counts = np.zeros_like(histogram)
    patterns = fitted + window_plans.pack_best_fit_decreasing(residual)
    for contents, n_windows in patterns:
        for length, n_pieces in contents:
            assigned_counts[length] += n_windows * n_pieces
    assert assigned_counts.tolist() == histogram.tolist() and len(patterns) < 10 * 256
    assert {pattern.tokens for pattern in fitted} == {256}


def test_least_squares_finds_perfect_packing_that_greedy_misses(spark):
    lengths = [51, 26, 23] * 6 + [27, 27, 23, 23] * 3
    assert (
        sum(
            pattern.windows
            for pattern in window_plans.pack_best_fit_decreasing(
                np.bincount(lengths, minlength=101)
            )
        )
        == 11
    )
    packing = pack_by_histogram(
        documents(spark, of_lengths(*lengths)),
        TOKENIZER,
        END,
        WindowConfig(100, depth=4),
    )
    pieces = packing.pieces().collect()
    assert len(pieces) == len(lengths) and {piece.placed_by for piece in pieces} == {
        FITTED
    }
    assert len({piece.sequence_id for piece in pieces}) == 9


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            prose("long", 3000),
            *(prose(seed, seed) for seed in range(40)),
        ],
        of_lengths(*[35] * 21),
    ],
    ids=["odd", "unpairable"],
)
def test_sequences_contain_every_token_exactly_once(spark, texts):
    config = WindowConfig(64, max_padding=1)
    docs = with_conflicting_columns(
        documents(spark, texts), "length", "ids", "rank", "windows"
    )
    packing = pack_by_histogram(docs, TOKENIZER, END, config)
    ids_by_doc = {
        doc_id: [*ids, END]
        for doc_id, ids in enumerate(reference_token_ids(TOKENIZER, texts))
    }
    expected = validate_sequences(packing.pieces().collect(), ids_by_doc, config)
    actual = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.sequences().collect()
    }
    assert actual == expected


def test_model_inputs_pad_non_power_of_two_lengths_and_reset_positions_per_piece(spark):
    texts = [
        None,
        prose("long", 30),
        *of_lengths(20, 19, 19, 19, 19, 16, 16, 16, 16, 11, 9),
    ]
    config = WindowConfig(20)
    packing = pack_by_histogram(documents(spark, texts), TOKENIZER, END, config)
    ids_by_doc = [[*ids, END] for ids in reference_token_ids(TOKENIZER, texts)]
    expected = defaultdict(list)
    for piece in packing.pieces().orderBy("offset").collect():
        tokens = expected[piece.sequence_id]
        segment_id = tokens[-1][1] + 1 if tokens else 1
        tokens += [
            (ids_by_doc[piece.doc_id][piece.start + pos], segment_id, pos)
            for pos in range(piece.length)
        ]
    assert {16, 19, 20} <= set(map(len, expected.values()))
    for tokens in expected.values():
        tokens += [(-1, 0, 0)] * (
            0 if len(tokens) in (1, 2, 4, 8, 16) else 20 - len(tokens)
        )
    assert {
        sequence_id: list(zip(*columns))
        for sequence_id, *columns in packing.model_inputs(-1).collect()
    } == expected


@pytest.mark.parametrize(
    "texts", [[], [None, "", "a few words", "a few words"]], ids=["empty", "short"]
)
def test_exported_sequences_contain_all_tokens(spark, tmp_path, target, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sequence_export(spark, str(tmp_path), target).collect()
    exported = [
        token
        for row in rows
        for token, segment_id in zip(row.input_ids, row.segment_ids)
        if segment_id
    ]
    assert sorted(exported) == sorted(
        token for ids in reference_token_ids(TOKENIZER, texts) for token in [*ids, END]
    )


def test_duplicate_rows_and_null_ids_get_unique_positions_regardless_of_input_order(
    spark,
):
    texts = of_lengths(9, 9, 9, 7, 7, 12, 4)
    doc_ids = [1, 1, 1, None, None, 2, 2]
    forward_df, reversed_df = (
        pack_by_histogram(
            documents(spark, texts[::step], doc_ids[::step]),
            TOKENIZER,
            END,
            WindowConfig(16),
        ).pieces()
        for step in (1, -1)
    )
    assert_same(forward_df, reversed_df)
    assert len(set(sorted_rows(forward_df, "sequence_id", "offset"))) == len(texts)


def test_empty_input_produces_no_sequences(spark):
    packing = pack_by_histogram(documents(spark, []), TOKENIZER, END)
    assert packing.pieces().count() == packing.sequences().count() == 0


def test_sample_corpus_is_packed_mostly_by_least_squares(spark, sample_dir):
    doc_ids, texts = zip(
        *read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: [*ids, END]
        for doc_id, ids in zip(doc_ids, reference_token_ids(TOKENIZER, texts))
    }
    pieces = queries.histogram_packed_pieces(spark, sample_dir).collect()
    sequences = validate_sequences(pieces, ids_by_doc, WindowConfig())
    token_fractions = Counter()
    for piece in pieces:
        token_fractions[piece.placed_by] += piece.length / sum(
            map(len, ids_by_doc.values())
        )
    assert token_fractions[FITTED] > 0.6 and token_fractions[CUT] < 0.05
    assert sum(WindowConfig().padding(len(ids)) for ids in sequences.values()) < len(
        sequences
    )
