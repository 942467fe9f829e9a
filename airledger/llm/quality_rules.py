"""Quality rules with cutoffs calibrated to bound the false rejection rate, implemented entirely in Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.tables import (
    columns_except,
    broadcast_if_small,
    checkpoint_small_table,
)
from airledger.llm.texts import sanitize_text
from airledger.session import cut_lineage


class QualityRule(NamedTuple):
    """A statistic (higher is worse), the step between its candidate cutoffs, and its share of the risk budget."""

    statistic: str
    step: float
    risk_share: float


# Candidate cutoffs are fixed before any label is seen, so all labels serve as holdout data.
RULES = {
    "symbols": QualityRule("try_divide(n_symbols, n_words)", 0.01, 0.6),
    "capitals": QualityRule("try_divide(n_capitals, word_chars)", 0.015, 0.1),
    "duplicate_lines": QualityRule("try_divide(n_dup_lines, n_lines)", 0.015, 0.1),
    "repeated_words": QualityRule("try_divide(n_repeat_words, n_words)", 0.01, 0.1),
    "word_length": QualityRule("try_divide(word_chars, n_words)", 0.25, 0.1),
}
CUTOFFS_PER_RULE = 64
MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_BASE_FAILURE_CONDITION = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class RiskConfig:
    """Settings for the false rejection guarantee and for choosing among the cutoffs that satisfy it."""

    # With probability `confidence`, the rules reject at most this fraction of the good documents in every stratum.
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    # Cost of rejecting one good document, relative to keeping one bad document.
    false_rejection_cost: int = 10
    # Minimum gain on the labelled documents (bad rejected - cost * good rejected) for a rule to be used.
    min_gain: int = 3


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, its ``MEASURES``, ``base_failed``, ``failed_rules`` and the ``kept`` flag.

    A document fails the base rules if it has under 50 words or if over half of them are in repeated trigrams,
    so null and empty texts fail. Other documents are kept unless they exceed a cutoff certified by
    :func:`calibrate_cutoffs` from ``labels`` (``doc_id``, ``quality``: 1 for good, 0 for bad). A value equal to its
    cutoff passes. ``certified`` indicates whether a row's stratum has any cutoff; if not, only the base rules apply.

    A null stratum is treated as its own stratum. Null labels are ignored, and conflicting labels resolve to
    good. Duplicate rows are each evaluated, and a row with a null id is evaluated but has no label.
    """
    result_columns = [*MEASURES, "base_failed", "certified", "failed_rules", "kept"]
    return _apply_quality_rules(
        documents, labels, stratum, risk, columns_except(keep, result_columns)
    ).select("row.*", *result_columns)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged. No text is shuffled."""
    return (
        _apply_quality_rules(documents, labels, stratum, risk, [F.col("*")])
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str,
    risk: RiskConfig,
    passthrough: list[Column],
) -> DataFrame:
    prepared = documents.select(
        "doc_id",
        F.struct(F.col(stratum).alias("name")).alias("stratum"),
        F.struct(*passthrough).alias("row"),
        sanitize_text().alias("text"),
    )
    measures = cut_lineage(_compute_measures(prepared))
    levels = F.expr("map_from_entries(collect_list(struct(rule, level))) as levels")
    cutoffs = broadcast_if_small(
        calibrate_cutoffs(measures, labels, risk).groupBy("stratum").agg(levels),
        _MAX_BROADCAST_STRATA,
    )
    failures = [
        F.when(_cutoff_level(rule) > F.col("levels")[name], name)
        for name, rule in RULES.items()
    ]
    return (
        measures.join(cutoffs, "stratum", "left")
        .withColumns(
            {
                "certified": F.isnotnull("levels"),
                "failed_rules": F.array_compact(F.array(*failures)),
            }
        )
        .withColumn("kept", F.expr("not base_failed and size(failed_rules) = 0"))
    )


def _compute_measures(documents: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality measures.

    To find repeated trigrams without a shuffle, each is encoded as one integer: its hash in the high bits and its
    position in the low bits. Sorting makes equal hashes adjacent, and only those candidates are compared by their text.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    trigram_keys = """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) | i))"""
    candidate_positions = """transform(
        filter(windows, (key, i) -> shiftrightunsigned(key ^ get(windows, i - 1), 31) = 0
            or shiftrightunsigned(key ^ get(windows, i + 1), 31) = 0),
        key -> int(key & 2147483647))"""
    candidate_trigrams = f"""sort_array(transform({candidate_positions},
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) as window, i as place)))"""
    repeated_positions = """sort_array(filter(spelled,
        (each, i) -> each.window in (get(spelled, i - 1).window, get(spelled, i + 1).window)).place)"""
    covered_word_counts = (
        "transform(repeated, (place, i) -> least(3, get(repeated, i + 1) - place))"
    )
    return (
        documents.withColumn(
            "words", F.regexp_extract_all("text", F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)
        )
        .withColumn(
            "lines",
            F.filter(
                F.split("text", "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
            ),
        )
        .withColumn("windows", F.expr(trigram_keys))
        .withColumn("spelled", F.expr(candidate_trigrams))
        .withColumn("repeated", F.expr(repeated_positions))
        .selectExpr(
            *other_columns,
            "bigint(size(words)) as n_words",
            "bigint(length(array_join(words, ''))) as word_chars",
            "bigint(regexp_count(text, '[#*$%&|<>]')) as n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) as n_dup_lines",
            f"aggregate({covered_word_counts}, 0L, (total, n) -> total + n) as n_repeat_words",
            "bigint(size(lines)) as n_lines",
            r"bigint(regexp_count(text, r'\p{Lu}')) as n_capitals",
        )
        .withColumn("base_failed", F.expr(_BASE_FAILURE_CONDITION))
    )


def calibrate_cutoffs(
    measures: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the certified ``cutoff``, if any, per ``stratum`` and ``rule``, with its supporting counts and ``p_value``.

    ``measures`` has ``doc_id``, ``stratum`` (never null), ``base_failed`` and the ``MEASURES``. On the labelled good
    documents that pass the base rules, an exact binomial test checks whether each cutoff's rejection rate is below
    its rule's share of the risk budget. Cutoffs are nested, so testing them from loose to strict needs no correction;
    a Bonferroni correction is applied across strata and rules. The guarantee therefore holds simultaneously
    for all certified cutoffs. The one with the highest gain is selected, with ties going to the median cutoff.

    Each stratum is calibrated on its own labels only, so a stratum with too few labels gets no cutoffs.
    """
    doc_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("good"))
    )
    levels = [
        F.struct(F.lit(name).alias("rule"), _cutoff_level(rule).alias("level"))
        for name, rule in RULES.items()
    ]
    counts = checkpoint_small_table(
        measures.filter("not base_failed")
        .join(doc_labels, "doc_id")
        .select("stratum", "good", F.inline(F.array(*levels)))
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    # Exclude strata too small to reach significance even on their own from the Bonferroni correction (Tarone, 1990).
    max_rule_risk = risk.max_false_rejection * max(
        rule.risk_share for rule in RULES.values()
    )
    min_good_labels = math.log(_bonferroni_significance(risk, 1), 1 - max_rule_risk)
    stratum_sizes = counts.groupBy("stratum").agg(
        (F.sum("good") / len(RULES)).alias("n_good")
    )
    return _select_cutoffs(
        counts,
        risk,
        _bonferroni_significance(
            risk, stratum_sizes.filter(F.col("n_good") >= min_good_labels).count()
        ),
    )


def _bonferroni_significance(risk: RiskConfig, n_strata: int) -> float:
    return (1 - risk.confidence) / (max(n_strata, 1) * len(RULES))


def _select_cutoffs(
    counts: DataFrame, risk: RiskConfig, significance: float
) -> DataFrame:
    def get_rule_field(field: str) -> Column:
        pairs = [
            F.lit(item)
            for name, rule in RULES.items()
            for item in (name, getattr(rule, field))
        ]
        return F.create_map(*pairs)[F.col("rule")]

    level_grid = counts.select("stratum", "rule").distinct()
    level_grid = level_grid.selectExpr(
        "*", f"explode(sequence(0, {CUTOFFS_PER_RULE})) as level", "0 good", "0 bad"
    )
    rule_window = Window.partitionBy("stratum", "rule")
    higher_levels = rule_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = (
        level_grid.unionByName(counts)
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumn("n_good", F.sum("good").over(rule_window))
        .withColumns(
            {
                "good_rejected": F.sum("good").over(higher_levels),
                "bad_rejected": F.sum("bad").over(higher_levels),
            }
        )
        .withColumn(
            "gain",
            F.expr(f"bad_rejected - {risk.false_rejection_cost} * good_rejected"),
        )
        .filter(F.col("gain") >= risk.min_gain)
        .withColumn("cutoff", F.col("level") * get_rule_field("step"))
        .withColumn("allowed", risk.max_false_rejection * get_rule_field("risk_share"))
        .withColumn(
            "p_value",
            binomial_tail(F.col("good_rejected"), F.col("n_good"), F.col("allowed")),
        )
    )
    cutoff_details = F.struct(
        "level", "cutoff", "n_good", "good_rejected", "bad_rejected", "p_value"
    )
    return (
        candidates.filter(F.col("p_value") <= significance)
        .withColumn("best", F.max("gain").over(rule_window))
        .filter("gain = best")
        .groupBy("stratum", "rule")
        .agg(F.sort_array(F.collect_list(cutoff_details)).alias("equals"))
        .selectExpr(
            "stratum", "rule", "inline(slice(equals, int(size(equals) div 2) + 1, 1))"
        )
    )


def _cutoff_level(rule: QualityRule) -> Column:
    """Return the index of the strictest cutoff a document passes, or ``CUTOFFS_PER_RULE`` if it passes none."""
    steps = F.coalesce(F.expr(rule.statistic), F.lit(0.0)) / rule.step
    return F.least(F.ceil(steps - 1e-9), F.lit(CUTOFFS_PER_RULE)).cast("int")


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, or null if ``k`` is not below the mean.

    The sum covers the terms from ``k`` down to where they become negligible in double precision.
    """
    log_choose = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_choose + k * F.log(p) + (n - k) * F.log1p(-p))
    min_k = F.greatest(k - F.ceil(10 * F.sqrt(n * p)) - 40, F.lit(0))
    tail_ratio = F.aggregate(
        F.sequence(min_k, k),
        F.lit(0.0),
        lambda acc, i: 1 + acc * i * (1 - p) / (n - i + 1) / p,
    )
    return F.when(k < n * p, pmf_at_k * tail_ratio)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly for n <= 20, and to double precision with Stirling's series for larger n."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
