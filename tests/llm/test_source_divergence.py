"""Tests for source divergences against SQL and for term stripes against a pure Python reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airledger.llm import queries
from airledger.llm.queries_sql import SOURCE_DIVERGENCE_SQL
from airledger.llm.source_divergence import (
    shares,
    compute_source_divergences,
    build_term_stripes,
)
from airledger.llm.stripe_files import compute_shard_divergences, write_shard
from airledger.llm.tables import read_corpus
from tests.compare import assert_same, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_documents_sql,
    prose,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string, source string"
WORDS = [
    "Air",
    "air",
    "DUST",
    "été",
    "Été",
    "ß",
    "￮",
    "😀",
    "it's",
    "x1y",
    "a_b",
    "[z]",
    "@`{",
]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(3)

    def generate_text() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))

    rows = [
        (
            generate_text(),
            rng.choice(["en", "", None]),
            rng.choice(["a", "a", "B", "é", None]),
        )
        for _ in range(400)
    ]
    rows += [(text, "en", "odd") for text in [*EDGE_CASE_TEXTS, "air dust " * 200_000]]
    rows += [("￮ 😀 b a", "ties", "one"), ("c", "ties", "two")] * 30
    return [
        *rows,
        (None, "en", "mute"),
        ("few", "rare", "a"),
        ("", "rare", "b"),
        ("alone", "single", "a"),
    ]


def test_sample_divergences_match_sql(spark, sample_dir):
    expected = run_documents_sql(
        SOURCE_DIVERGENCE_SQL, read_corpus(spark, sample_dir, "documents")
    )
    assert_same(queries.source_divergence(spark, sample_dir), expected)


@pytest.mark.parametrize("cells_per_block", [3, 2**18])
def test_edge_cases_match_sql_regardless_of_block_size(
    spark, odd_rows, cells_per_block
):
    docs_df = spark.createDataFrame(odd_rows, SCHEMA)
    actual = compute_source_divergences(
        with_conflicting_columns(docs_df, "term", "n", "value"),
        cells_per_block=cells_per_block,
    ).toArrow()
    assert_same(actual, run_documents_sql(SOURCE_DIVERGENCE_SQL, docs_df))
    actual_rows = sorted_rows(actual, "lang", "source", "part", "rank", "item", "value")
    assert [row[4] for row in actual_rows if row[:3] == ("ties", "one", "term")] == [
        "a",
        "b",
        "￮",
        "😀",
    ]
    assert [row[4:] for row in actual_rows if row[0] in ("rare", "single")] == [
        ("b", 0),
        ("a", 0),
    ]


def test_divergences_match_sql_with_skewed_sources(spark):
    rng = random.Random(5)
    words = prose("vocabulary", 120).split()
    rows = [(" ".join(rng.choices(words, k=60)), "en", "hot") for _ in range(100)]
    rows += [
        (" ".join(rng.choices(words, k=i % 7) * i), "en", f"site{i}")
        for i in range(200)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    assert_same(
        compute_source_divergences(docs_df, cells_per_block=300),
        run_documents_sql(SOURCE_DIVERGENCE_SQL, docs_df),
    )


@pytest.mark.parametrize("spill_bytes", [1, 4000, 2**25])
def test_stripes_match_reference_counts_regardless_of_spill_threshold(
    spark, odd_rows, spill_bytes
):
    doc_frequencies = Counter()
    term_counts = defaultdict(Counter)
    for text, lang, source in odd_rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        for term, n in Counter(terms).items():
            doc_frequencies[lang or "", term] += 1
            term_counts[lang or "", term][source or ""] += n
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    stripes = build_term_stripes(
        session.createDataFrame(odd_rows, SCHEMA).coalesce(2), spill_bytes
    ).collect()
    assert {
        (row.lang, row.term): row.documents for row in stripes
    } == doc_frequencies and len(stripes) == len(term_counts)
    assert {
        (row.lang, row.term): dict(zip(row.sources, row.counts)) for row in stripes
    } == term_counts


def test_stored_shards_match_sql_over_combined_documents(spark, odd_rows, tmp_path):
    # Terms in the "ties" language only reach the minimum frequency when all three shards are combined.
    shards = {
        f"crawl-{i}": spark.createDataFrame(odd_rows[i::3], SCHEMA) for i in range(3)
    }
    write_shard(shards["crawl-2"], str(tmp_path), "crawl-0")
    for name, shard_df in shards.items():
        write_shard(
            with_conflicting_columns(shard_df, "term", "sources"), str(tmp_path), name
        )
    (tmp_path / "interrupted/v000001").mkdir(parents=True)
    expected_all = run_documents_sql(
        SOURCE_DIVERGENCE_SQL, spark.createDataFrame(odd_rows, SCHEMA)
    )
    assert_same(compute_shard_divergences(spark, str(tmp_path)), expected_all)
    expected_subset = run_documents_sql(
        SOURCE_DIVERGENCE_SQL, shards["crawl-0"].union(shards["crawl-2"])
    )
    assert_same(
        queries.shard_divergence(spark, str(tmp_path), "crawl-0,crawl-2,crawl-0"),
        expected_subset,
    )


def test_writing_empty_input_clears_shard(spark, sample_dir, target):
    assert compute_shard_divergences(spark, target).isEmpty()
    assert not queries.stripe_export(spark, sample_dir, target, shard="a").isEmpty()
    assert write_shard(spark.createDataFrame([], SCHEMA), target, "a").isEmpty()
    assert compute_shard_divergences(spark, target).isEmpty()


def test_rejects_unknown_and_unsafe_shard_names(spark, target):
    with pytest.raises(FileNotFoundError):
        compute_shard_divergences(spark, target, ["unknown"])
    with pytest.raises(ValueError, match="has to match"):
        write_shard(spark.createDataFrame([], SCHEMA), target, "../a")


def test_shares_are_exact_when_intermediates_exceed_int64():
    counts = [0, 1, 10**10 + 7, 3 * 10**14 + 1]
    total = 9 * 10**14 + 11
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 10**8) for count in counts]
    assert shares(np.array(counts), np.int64(total), 10**8, 5).tolist() == expected


def test_empty_input_returns_no_divergences(spark):
    assert compute_source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
