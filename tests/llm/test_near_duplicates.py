"""Tests for sketches, connected components and near-duplicate grouping against exact set comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from airledger.llm import near_duplicates, queries
from airledger.llm.components import connected_components
from airledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from airledger.llm.queries_sql import DUPLICATE_GROUPS_SQL
from airledger.llm.shingles import sketch
from airledger.llm.tables import read_corpus
from airledger.llm.texts import RaggedArray
from airledger.session import cut_lineage
from tests.compare import assert_same, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_documents_sql,
    documents,
    prose,
    with_conflicting_columns,
    with_words_changed,
)


@pytest.mark.parametrize("size", [1, 4, 2000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(40):
        left_only, shared, right_only = rng.integers(0, 2**64, (3, size), np.uint64)
        bins = sketch(
            RaggedArray.of_lengths(
                np.concatenate([left_only, shared, shared, right_only]),
                [2 * size, 0, 2 * size],
            ),
            128,
        )
        assert (bins[0] < bins[1]).all() and (bins[2] < bins[1]).all()
        match_rates.append((bins[0] == bins[2]).mean())
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.025)
    assert np.std(match_rates) < 1.3 * (2 / 9 / 128) ** 0.5


def test_connected_components_handles_long_path_and_hub_across_tasks(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((9999, n) for n in range(1000, 1200)),
        (5, 5),
        (None, 3),
        (-1, -2),
        (-2, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(7),
        edges_per_task=80,
    )
    expected = [
        (-1, -2),
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in [*range(1001, 1200), 9999]),
    ]
    assert sorted(sorted_rows(components_df)) == expected


def test_sample_groups_match_sql(spark, sample_dir):
    expected = run_documents_sql(
        DUPLICATE_GROUPS_SQL, read_corpus(spark, sample_dir, "documents")
    )
    assert_same(queries.duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("documents_per_block", [512, 2])
def test_chained_near_duplicates_and_edge_cases_match_sql(spark, documents_per_block):
    rng, variants = random.Random(0), [prose(0, 120)]
    for i in range(150):
        positions = rng.sample(range(120), rng.choice([0, 1, 1, 2, 2, 3]))
        variants.append(with_words_changed(rng.choice(variants), positions, f"v{i}x"))
    words = prose(1, 104).split()
    threshold_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    short_texts = [
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a b a b a b",
        "b a b a b a b",
        None,
        "",
    ]
    long_texts = [prose(2, 30_000), with_words_changed(prose(2, 30_000), [29_000])]
    texts = [*variants, *threshold_texts, *short_texts, *long_texts, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts, rng.sample(range(-500, 500), len(texts)))
    config = SimilarityConfig(85, documents_per_block=documents_per_block)
    groups_df = near_duplicate_groups(
        with_conflicting_columns(docs_df, "kept", "digest", "bucket"), config
    )
    assert_same(groups_df, run_documents_sql(DUPLICATE_GROUPS_SQL, docs_df))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many texts each verification pass sends to its comparison tiles."""
    counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: counts.append(args[0].count()) or original_links(*args),
    )
    return counts


@pytest.mark.parametrize("strangers_id", [-1, 2000])
def test_verification_cost_is_linear_in_group_size(spark, compared, strangers_id):
    outlier_text = with_words_changed(prose(0, 200), [20, 60, 100, 140, 180])
    texts = [*(f"{prose(0, 200)} end{i}" for i in range(2000)), outlier_text]
    docs_df = documents(spark, texts, [*range(2000), strangers_id])
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(documents_per_block=16))
    assert dict(sorted_rows(groups_df.groupBy("component_id").count())) == {
        0: 2000,
        strangers_id: 1,
    }
    assert len(compared) <= 3 and max(compared) < 2 * len(texts)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, compared):
    texts = [f"{prose('template', 200)} {prose(seed, 30)}" for seed in range(1000)]
    texts += [
        with_words_changed(texts[500], [215]),
        f"{prose('template', 200)} {prose('shorter', 20)}",
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(documents_per_block=16)
    )
    assert sorted_rows(groups_df.filter("not kept"), "doc_id", "component_id") == [
        (1000, 500)
    ]
    assert max(compared) < 3 * len(texts)


def test_rarest_shingle_buckets_cover_every_similar_pair(spark):
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(200)
    ]
    docs_df = documents(spark, list(map(" ".join, shingle_sets)))
    members_df = docs_df.selectExpr("doc_id", "doc_id as component")
    rows = near_duplicates._rebucket_by_rarest_shingles(
        members_df, docs_df, SimilarityConfig(80, shingle_words=1)
    ).collect()
    candidate_pairs = {
        frozenset((a.doc_id, b.doc_id))
        for a in rows
        if a.leads
        for b in rows
        if a.bucket == b.bucket
    }
    all_pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        frozenset((m, n))
        for (m, a), (n, b) in all_pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    }
    assert len(similar_pairs) > 500 and similar_pairs <= candidate_pairs


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    texts = [prose(0), prose(0), prose(0), prose(0), prose(0), None, None]
    doc_ids = [2, 2, 3, None, None, 4, 5]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, doc_ids), "place")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "place", "odd.name", "row"]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        2,
        4,
        5,
        None,
        None,
    ]


def test_null_and_duplicate_ids_do_not_cause_partition_skew(spark):
    docs_df = documents(
        spark, [prose(seed, 20) for seed in range(600)], [None, 7] * 300
    )
    deduplicated_df = drop_near_duplicates(cut_lineage(docs_df.repartition(6)))
    rows = deduplicated_df.selectExpr(
        "doc_id", "text", "spark_partition_id() as task"
    ).collect()
    assert (
        len(rows) == 301 and len({row.task for row in rows if row.doc_id is None}) == 6
    )
    assert [row.text for row in rows if row.doc_id] == [
        min(prose(seed, 20) for seed in range(1, 600, 2))
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
