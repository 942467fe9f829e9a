"""A quality classifier that learns from trusted documents and unlabelled ones, with no bad examples."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from operator import eq, mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.texts import with_text_columns
from airledger.session import cut_lineage

# Characters whose number per word tells prose from markup, tables, shouting and noise.
_CHARACTER_GROUPS = ("#*$%&|<>=+@^~_\\/{}[]", "!?", ".,;:", "0123456789")
_UPPERCASE_RUN_PATTERN = re.compile("[A-Z][A-Z]+")
_N_FEATURES = len(_CHARACTER_GROUPS) + 7
_SCORE_BINS = 1000
_STEPS, _LEARNING_RATE = 400, 0.05
# Within the usual range there is more noise to fit than outside it, so those weights are held back more.
_WEIGHT_DECAY = (1e-3, 1e-4)
_MIN_FEATURE_SCALE = 0.05


def style_features(text: str) -> list[float] | None:
    """Measures of a whole text's style that hold in any language; None if it has no words.

    Rates are given by their square roots, which makes their noise about the same at every level.
    """
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.split("\n") if line.strip()]
    lengths = np.fromiter(map(len, words), float)
    counts = [
        *(sum(map(text.count, marks)) for marks in _CHARACTER_GROUPS),
        len(_UPPERCASE_RUN_PATTERN.findall(text)),
        sum(map(eq, words, words[1:])),
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
        np.count_nonzero((lengths > 1) & (lengths < 5)),
    ]
    rates = [
        *(count / len(words) for count in counts),
        1 - len(set(lines)) / len(lines),
    ]
    return [*map(math.sqrt, rates), math.log(lengths.mean()), math.log(len(words))]


@dataclass(frozen=True)
class QualityModel:
    """A logistic score over the features, each measured against the range that trusted texts have.

    A feature has three terms: its position, and how far it lies above and below that range. Lying outside can
    only lower the score, so junk of a kind that the fit never saw gains nothing by it.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    # The share of good documents that the fit assumed.
    prior: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        standard = (features - self.centre) / self.spread
        return np.hstack(
            [
                np.clip(standard, -1, 1),
                -np.log(np.maximum(np.hstack([standard, -standard]), 1)),
            ]
        )

    def term_columns(self, features: str) -> list[Column]:
        """The :meth:`terms` of a column of features."""
        standard = [
            f"({features}[{place}] - {centre}d) / {spread}d"
            for place, (centre, spread) in enumerate(zip(self.centre, self.spread))
        ]
        forms = (
            "least(greatest({}, -1), 1)",
            "-ln(greatest({}, 1))",
            "-ln(greatest(-{}, 1))",
        )
        return [F.expr(form.format(each)) for form in forms for each in standard]

    def logit(self, features: str) -> Column:
        """The log odds of being good."""
        return sum(
            map(mul, self.term_columns(features), self.weights.tolist()),
            F.lit(self.bias),
        )


def score_quality(
    documents: DataFrame, trusted: DataFrame, max_sample: int = 20_000
) -> DataFrame:
    """Each row's ``doc_id``, its ``score`` from 0 to 1, and the estimated share of good documents, ``prior``.

    ``trusted`` lists the ``doc_id`` of some good documents, which must be typical of all good ones. A starting model
    ranks by likeness to them; it is fitted on ``max_sample`` trusted and as many unlabelled documents at most, chosen
    by hash. The prior is then read off the ranks of all documents, and the final model minimises the non-negative
    risk over all of them. A score depends on the whole ``text`` and on nothing else.

    A null, empty or blank text scores 0. Without any trusted text, the others score 0.5. Repeated rows get
    equal scores, a row without an id is scored but never trusted, and other columns are left out.
    """

    def describe(texts: pa.StringArray) -> list:
        return [list(map(style_features, texts.to_pylist()))]

    described = with_text_columns(
        documents.select("doc_id", "text"), "features array<double>", lambda: describe
    )
    marks = trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    rows = cut_lineage(
        described.drop("text")
        .join(marks, "doc_id", "left")
        .fillna({"is_trusted": False})
    )
    model = fit_quality_model(rows.filter("features is not null"), max_sample)
    score = F.when(F.isnull("features"), 0.0).otherwise(
        1 / (1 + F.exp(-model.logit("features")))
    )
    return rows.select(
        "doc_id", score.alias("score"), F.lit(model.prior).alias("prior")
    )


def fit_quality_model(rows: DataFrame, max_sample: int) -> QualityModel:
    """The model for rows of ``doc_id``, ``features`` and ``is_trusted``."""
    positives = _sample_features(rows.filter("is_trusted"), max_sample)
    unlabelled = _sample_features(rows, max_sample)
    blank = QualityModel(
        np.zeros(_N_FEATURES), np.ones(_N_FEATURES), np.zeros(3 * _N_FEATURES), 0.0, 0.5
    )
    if not len(positives):
        return blank
    blank = replace(
        blank,
        centre=positives.mean(axis=0),
        spread=np.maximum(2 * positives.std(axis=0), _MIN_FEATURE_SCALE),
    )
    is_trusted = np.repeat([1, 0], [len(positives), len(unlabelled)])
    ranking = _minimise_risk(
        blank,
        _Cells(
            blank.terms(np.vstack([positives, unlabelled])), is_trusted, 1 - is_trusted
        ),
    )
    score_bins, cells = _aggregate_into_cells(rows, ranking)
    model = _minimise_risk(
        replace(ranking, prior=_estimate_prior(score_bins, cells)), cells
    )
    return _minimise_risk(model, _aggregate_into_cells(rows, model)[1])


class _Cells(NamedTuple):
    """Groups of documents: their mean terms, and how many of each are trusted and unlabelled."""

    terms: np.ndarray
    n_trusted: np.ndarray
    n_unlabelled: np.ndarray


def _aggregate_into_cells(
    rows: DataFrame, model: QualityModel
) -> tuple[np.ndarray, _Cells]:
    """All documents in a bounded number of cells, by descending score bin and by their most unusual feature.

    The documents of a cell have the same score, so at this model the cells have the risk and gradient of the corpus.
    """
    terms = model.term_columns("features")
    score_bin = F.floor(_SCORE_BINS / (1 + F.exp(-model.logit("features") / 10)))
    beyond = F.array(*terms[_N_FEATURES:])
    cells = rows.groupBy(
        score_bin.alias("bin"),
        F.array_position(beyond, F.array_min(beyond)).alias("oddest"),
    ).agg(
        F.count_if("is_trusted"),
        F.count("*"),
        *(F.avg(term).alias(f"term{n}") for n, term in enumerate(terms)),
    )
    # Rounding takes out what the order of summation leaves, so that the model does not depend on the partitions.
    table = np.array(sorted(cells.collect(), reverse=True)).round(6)
    return table[:, 0], _Cells(table[:, 4:], table[:, 2], table[:, 3])


def _sample_features(rows: DataFrame, size: int) -> np.ndarray:
    chosen = (
        rows.orderBy(F.xxhash64("doc_id", "features"))
        .select("features")
        .limit(size)
        .toArrow()
    )
    return (
        chosen["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )


def _minimise_risk(start: QualityModel, cells: _Cells) -> QualityModel:
    """Descend on the non-negative risk with the sigmoid loss (Kiryo and others, 2017), by Adam.

    The loss on bad documents is that on unlabelled ones less the good ones' part. Where this difference falls
    below zero the model has begun to fit noise, and the step raises it instead.
    """
    inputs = np.c_[np.ones(len(cells.terms)), cells.terms]
    good = start.prior * cells.n_trusted / cells.n_trusted.sum()
    bad = cells.n_unlabelled / cells.n_unlabelled.sum() - good
    weights = np.append(start.bias, start.weights)
    mean = np.zeros_like(weights)
    square = np.zeros_like(weights)
    kinds = [1, _N_FEATURES, 2 * _N_FEATURES]
    decay = np.repeat([0, *_WEIGHT_DECAY], kinds)
    floor = np.repeat([-np.inf, -np.inf, 0], kinds)
    for step in range(1, _STEPS + 1):
        scores = (1 + np.tanh(inputs @ weights / 2)) / 2
        masses = bad - good if bad @ scores >= 0 else -bad
        gradient = (masses * scores * (1 - scores)) @ inputs + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= (
            _LEARNING_RATE
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        )
        weights = np.maximum(weights, floor)
    return replace(start, bias=float(weights[0]), weights=weights[1:])


def _estimate_prior(score_bins: np.ndarray, cells: _Cells) -> float:
    """The share of good documents among all, by the best bin of the ranking (Garg and others, 2021).

    Above a score that only good documents reach, the share of all documents is the prior times the share of
    trusted ones. The score is chosen where that ratio has the lowest upper confidence bound.
    """
    ends_bin = np.diff(score_bins, append=-1) != 0
    everyone, trusted = (
        cells.n_unlabelled.cumsum()[ends_bin],
        cells.n_trusted.cumsum()[ends_bin],
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * total[-1])) for total in (everyone, trusted)
    )
    everyone, trusted = (
        total[trusted > 0] / total[-1] for total in (everyone, trusted)
    )
    best = np.argmin((everyone + margin) / trusted)
    return float(min(everyone[best] / trusted[best], 1))
