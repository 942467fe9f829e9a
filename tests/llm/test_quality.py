"""Tests for the calibrated quality rules and positive-unlabelled classifier. The low-quality texts are synthetic."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import quality_classifier, quality_rules, queries
from airledger.llm.quality_classifier import score_quality
from airledger.llm.queries_sql import TEXT_MEASURES_SQL
from airledger.llm.tables import read_corpus
from tests.compare import assert_same, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_documents_sql,
    documents,
    prose,
    with_conflicting_columns,
)


def _make_labels_df(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_sample_metrics_match_sql_and_good_documents_are_retained(spark, sample_dir):
    results_df = queries.quality_verdicts(spark, sample_dir)
    expected = run_documents_sql(
        TEXT_MEASURES_SQL, read_corpus(spark, sample_dir, "documents")
    )
    assert_same(results_df.select(expected.column_names), expected)
    labelled_df = results_df.filter("not base_failed").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        sorted_rows(labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.3


def test_edge_case_metrics_match_sql_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 49),
        prose(0, 50),
        "a a a a",
        "x\n\nx\r\nx\n \n \n#<x>",
        "a b " * 50_000,
    ]
    texts += [f"{prose(1, 25)} {prose(2, n)} {prose(1, 25)}" for n in (49, 50)]
    texts += ["".join(rng.choices("ab \n|", k=150)) for _ in range(100)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "words", "kept"
    ).withColumn("lang", F.lit(None).cast("string"))
    results_df = quality_rules.evaluate_quality(
        docs_df, _make_labels_df(spark), keep=["doc_id", "kept", "odd.name"]
    )
    expected = run_documents_sql(TEXT_MEASURES_SQL, docs_df.select("doc_id", "text"))
    assert_same(results_df.select(expected.column_names), expected)
    assert results_df.filter("kept = base_failed").count() == 0


def test_binomial_tail_matches_exact_value(spark):
    cases = [
        (0, 1, 3),
        (0, 100, 3),
        (2, 19, 50),
        (21, 900, 3),
        (550, 20_000, 3),
        (1400, 3000, 50),
    ]
    cases_df = spark.createDataFrame(cases, "k bigint, n bigint, percent int")
    tails = cases_df.select(
        quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("percent") / 100)
    ).collect()
    for (k, n, percent), (tail,) in zip(cases, tails):
        exact = Fraction(
            sum(
                math.comb(n, i) * percent**i * (100 - percent) ** (n - i)
                for i in range(k + 1)
            ),
            100**n,
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_each_stratum_uses_cutoff_supported_by_its_labels(spark):
    # Each stratum has two lists of (symbols per 100 words, document count): good documents, then bad documents.
    strata = {
        "prose": ([(0, 400)], [(20, 30)]),
        "code": ([(30, 400)], [(60, 30)]),
        "blurred": ([(0, 392), (20, 8)], [(20, 300)]),
        None: ([(0, 150)], [(10, 10)]),
        "rare": ([(0, 150)], []),
        "formulas": ([(40, 4)], []),
    }
    doc_specs = [
        (name, quality, n_symbols)
        for name, groups in strata.items()
        for quality, group in zip((1, 0), groups)
        for n_symbols, count in group
        for _ in range(count)
    ]
    rows = [
        (n, "#" * n_symbols + prose(0), name)
        for n, (name, _, n_symbols) in enumerate(doc_specs)
    ]
    rows += [(None, "#" * n_symbols + prose(0), "unseen") for n_symbols in (5, 5, 6)]
    labels_df = _make_labels_df(
        spark,
        [
            *((n, spec[1]) for n, spec in enumerate(doc_specs)),
            (0, 0),
            (1, None),
            (None, 1),
        ],
    )
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filtered_df = quality_rules.drop_low_quality(
        with_conflicting_columns(docs_df, "stratum", "levels"), labels_df
    )
    assert filtered_df.columns == [
        *docs_df.columns,
        "stratum",
        "levels",
        "odd.name",
        "row",
    ]
    assert set(
        sorted_rows(
            filtered_df.groupBy("lang", F.regexp_count("text", F.lit("#"))).count()
        )
    ) == {
        ("prose", 0, 400),
        ("code", 30, 400),
        ("blurred", 0, 392),
        ("blurred", 20, 308),
        (None, 0, 150),
        (None, 10, 10),
        ("rare", 0, 150),
        ("formulas", 40, 4),
        ("unseen", 5, 2),
        ("unseen", 6, 1),
    }
    certified_df = quality_rules.evaluate_quality(
        docs_df, labels_df, keep=["lang"]
    ).filter("certified")
    assert set(sorted_rows(certified_df, "lang")) == {("prose",), ("code",)}


def test_cutoffs_match_exhaustive_search(spark):
    rng = random.Random(0)
    stratum_sizes = {"a": 3000, "b": 900, "c": 400, "d": 100}
    rows = [
        (stratum, is_good, min(int(rng.expovariate(1 / (2 if is_good else 25))), 90))
        for stratum, size in stratum_sizes.items()
        for is_good in rng.choices([1, 0], [4, 1], k=size)
    ]
    labelled_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "stratum", "quality", "n"]
    )
    metric_cols = {name: F.lit(0) for name in quality_rules.MEASURES} | {
        "n_words": F.lit(100),
        "n_symbols": F.col("n"),
    }
    cutoffs_df = quality_rules.calibrate_cutoffs(
        labelled_df.withColumns(metric_cols).withColumn("base_failed", F.lit(False)),
        labelled_df,
    )

    expected = []
    for stratum in stratum_sizes:
        good_values, bad_values = (
            [n for *key, n in rows if key == [stratum, quality]] for quality in (1, 0)
        )
        gains = {}
        for level in range(quality_rules.CUTOFFS_PER_RULE):
            false_rejections, size = sum(n > level for n in good_values), len(
                good_values
            )
            tail = Fraction(
                sum(
                    math.comb(size, k) * 3**k * 97 ** (size - k)
                    for k in range(false_rejections + 1)
                ),
                100**size,
            )
            if tail <= Fraction(5, 100) / (3 * len(quality_rules.RULES)):
                gains[level] = (
                    sum(n > level for n in bad_values) - 10 * false_rejections
                )
        if best_levels := [
            level for level, gain in gains.items() if gain == max(*gains.values(), 3)
        ]:
            expected.append((stratum, "symbols", best_levels[len(best_levels) // 2]))
    assert (
        sorted_rows(cutoffs_df, "stratum", "rule", "level") == expected
        and len(expected) == 3
    )


def test_rules_handle_empty_input(spark):
    assert (
        quality_rules.evaluate_quality(
            documents(spark, []), _make_labels_df(spark), stratum="doc_id"
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rates = dict(
        sorted_rows(held_out_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.1
    assert scores_df.first().prior == pytest.approx(
        labels_df.agg(F.avg("quality")).first()[0], abs=0.04
    )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) as quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same(queries.quality_scores(spark, str(tmp_path)), scores_df)


@pytest.mark.parametrize("n_good", [300, 900])
def test_estimates_prior_and_detects_unlabelled_low_quality_documents(spark, n_good):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 20,
    ]
    texts = [
        prose(n) if n < n_good else corruptions[n % 3](prose(n)) for n in range(1000)
    ]
    scores = score_quality(
        documents(spark, texts),
        spark.range(0, n_good, 2).toDF("doc_id"),
        max_sample=700,
    ).collect()
    assert scores[0].prior == pytest.approx(n_good / 1000, abs=0.04)
    assert sum((row.score >= 0.3) == (row.doc_id < n_good) for row in scores) >= 970


def test_aggregated_cells_match_row_level_risk_gradient_and_prior(spark):
    texts = [
        prose(n) if n % 4 else prose(n).replace(" ", " | ", n % 50) for n in range(800)
    ]
    features = np.array([quality_classifier.style_features(text) for text in texts])
    is_trusted = np.arange(800) % 4 == 1
    features_df = spark.createDataFrame(
        zip(range(800), features.tolist(), is_trusted.tolist()),
        ["doc_id", "features", "is_trusted"],
    )
    model = quality_classifier.fit_quality_model(features_df, max_sample=300)
    score_bins, cells = quality_classifier._aggregate_into_cells(features_df, model)

    def compute_risk_and_gradient(
        terms: np.ndarray, trusted_counts: np.ndarray, unlabelled_counts: np.ndarray
    ) -> list[float]:
        scores = 1 / (1 + np.exp(-terms @ model.weights - model.bias))
        positive_weights = model.prior * trusted_counts / trusted_counts.sum()
        unlabelled_weights = unlabelled_counts / unlabelled_counts.sum()
        risk = positive_weights @ (1 - scores) + max(
            (unlabelled_weights - positive_weights) @ scores, 0
        )
        return [
            risk,
            *((unlabelled_weights - 2 * positive_weights) * scores * (1 - scores))
            @ terms,
        ]

    expected = compute_risk_and_gradient(
        model.terms(features), is_trusted, np.ones(800)
    )
    assert len(cells.terms) < 600 and compute_risk_and_gradient(
        *cells
    ) == pytest.approx(expected, abs=1e-4)

    ranked_labels = is_trusted[np.argsort(-model.terms(features) @ model.weights)]
    margin = math.sqrt(math.log(40) / 1600) + math.sqrt(math.log(40) / 400)
    top_k_fractions = [
        (k / 800, ranked_labels[:k].sum() / 200)
        for k in range(1, 801)
        if ranked_labels[:k].any()
    ]
    overall_fraction, trusted_fraction = min(
        top_k_fractions, key=lambda pair: (pair[0] + margin) / pair[1]
    )
    assert quality_classifier._estimate_prior(score_bins, cells) == pytest.approx(
        overall_fraction / trusted_fraction, abs=0.005
    )


def test_trusted_documents_define_positive_class(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    scores_df = score_quality(
        read_corpus(spark, sample_dir, "documents"),
        labels_df.filter("quality = 0 and doc_id % 3 > 0"),
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    acceptance_rates = dict(
        sorted_rows(
            held_out_df.groupBy("quality").agg(F.expr("avg(int(score >= 0.3))"))
        )
    )
    assert acceptance_rates[0] > 0.8 and acceptance_rates[1] < 0.05


def test_scoring_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "twin", "twin", "twin", prose(0, 100_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, None, 4]),
        "features",
        "score",
        "is_trusted",
    )
    assert (
        sorted(
            row.score
            for row in score_quality(docs_df, _make_labels_df(spark)).collect()
        )
        == [0] * 3 + [0.5] * 4
    )
    scores = score_quality(
        docs_df, _make_labels_df(spark, [(4, 1), (4, 1), (0, 1), (None, 1)])
    ).collect()
    assert len(scores) == 7 and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (3, None)}) == 1
    assert score_quality(docs_df.limit(0), _make_labels_df(spark)).collect() == []
