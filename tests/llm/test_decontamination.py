"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import random

import pytest

from airledger.llm import decontamination
from airledger.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    fewest_edits,
    with_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    with_words_changed,
)


def _reference_edit_distance(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abc", k=rng.randrange(120))
        assert fewest_edits(pattern, text) == _reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("n_items", "stem", "n_texts"), [(25, [], 200), (150, ["b", "a", "c", "a"], 40)]
)
def test_index_finds_all_items_within_max_edit_distance(n_items, stem, n_texts):
    rng = random.Random(1)
    vocabulary = ["a", "ab", "b", "é", "c"]
    n_matches = 0
    items = [
        stem + rng.choices(vocabulary, k=rng.randint(1, 16)) for _ in range(n_items)
    ]
    index = ItemIndex(enumerate(map(" ".join, items)), MatchConfig())
    for _ in range(n_texts):
        mutated_item = [
            rng.choice(vocabulary) if rng.random() < 0.3 else word
            for word in rng.choice(items)
        ]
        text = rng.choices(vocabulary, k=rng.randrange(60)) + mutated_item
        distances = [
            (item_id, _reference_edit_distance(item, text), len(item) < 5)
            for item_id, item in enumerate(items)
        ]
        expected = [
            match for match in distances if match[1] <= len(items[match[0]]) // 4
        ]
        assert sorted(index.search(" ".join(text))) == expected
        n_matches += sum(not is_short for *_, is_short in expected)
    assert n_matches > 50


def test_shared_prefix_does_not_trigger_extra_verification(monkeypatch):
    prefix = "which of the following"
    verify_calls = []
    items = [(n, f"{prefix} {prose(n, 16 if n % 2 else 3)}") for n in range(2000)]
    index = ItemIndex(items, MatchConfig())
    monkeypatch.setattr(
        decontamination,
        "fewest_edits",
        lambda *args: verify_calls.append(args) or fewest_edits(*args),
    )
    assert index.search(
        f"{prose('a')} {prefix} {prose('b')} {items[7][1]} {items[8][1]}"
    ) == [(7, 0, 0), (8, 0, 0)]
    assert len(verify_calls) == 2


@pytest.mark.parametrize("bytes_per_shard", [2**20, 200])
def test_flags_only_documents_containing_benchmark_items(spark, bytes_per_shard):
    item = prose("item", 20)
    cjk_item = "这是一个没有空格的测试问题"
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, prose("unnamed", 12)),
        (5, cjk_item),
    ]
    expected_matches = {
        f"{prose(0, 50_000)} {item}": [(1, 0)],
        item.upper().replace(" ", "!!\n"): [(1, 0)],
        with_words_changed(item, [0, 4, 8, 12, 16]): [(1, 5)],
        with_words_changed(item, [0, 4, 8, 12, 16, 19]): [],
        f"{prose('unnamed', 12)} 前文{cjk_item}后文": [(None, 0), (5, 0)],
    }
    docs = with_conflicting_columns(
        documents(spark, [*expected_matches, *EDGE_CASE_TEXTS]),
        "Matches",
        "contaminated",
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = (
        with_contamination(
            docs, benchmark, MatchConfig(bytes_per_shard=bytes_per_shard)
        )
        .orderBy("doc_id")
        .collect()
    )
    long_matches = [
        [match[:2] for match in row.matches if not match.is_short] for row in rows
    ]
    assert long_matches == [*expected_matches.values(), *[[]] * len(EDGE_CASE_TEXTS)]
    assert [
        (row.text, *match) for row in rows for match in row.matches if match.is_short
    ] == [("one", 4, 0, True)]
    assert [row.doc_id for row in rows if row.contaminated] == [0, 1, 2, 4]


def test_min_item_words_controls_short_item_contamination(spark):
    benchmark = spark.createDataFrame(
        [(1, "capital of New Zealand")], "item_id bigint, text string"
    )
    docs = documents(spark, [f"{prose(0)} Capital of New Zealand?"])
    assert [
        drop_contaminated(docs, benchmark, MatchConfig(min_item_words=n)).count()
        for n in (5, 4)
    ] == [1, 0]


def test_drop_contaminated_preserves_columns_and_handles_empty_tables(spark):
    benchmark = spark.createDataFrame(
        [(1, prose(0, 20))], "item_id bigint, text string"
    )
    docs = with_conflicting_columns(
        documents(spark, [prose(0), prose(0), prose(1), prose(1)], [1, None, 2, 2]),
        "matches",
    )
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 2").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
