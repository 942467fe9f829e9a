"""Extract the main text of web pages using smoothed text-to-tag ratios (based on Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.page_hints import hint_weights
from airledger.llm.page_lines import Element, Line, parse_page
from airledger.llm.texts import with_text_columns

SIGMA = 1.0
# Text outside a paragraph, heading, list or table is less likely to be article content.
LOOSE_TEXT_WEIGHT = 0.6
# Minimum threshold as a fraction of the page's highest ratio, so boilerplate-only pages yield no content.
LEAST_THRESHOLD = 0.1
# Container scoring, in characters: the bonus for a dense headline and the penalty per sparse line or link.
HEADLINE_GAIN, SPARSE_COST = 200, 80

_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROOT_TAGS = ("", "html", "body")
_CONTAINER_TAGS = frozenset(
    [*_ROOT_TAGS, "article", "center", "div", "form", "main", "section", "td"]
)
_MIN_MENU_LINKS = 3


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the :func:`main_text` of each full ``html`` page, and ``n_chars``, its length in code points.

    Pages that are null, empty or have no content yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, without a shuffle, and other columns are preserved, including nulls.
    """

    def extract_batch(batch: pa.StringArray) -> tuple:
        texts = list(map(main_text, batch.to_pylist()))
        return texts, list(map(len, texts))

    return with_text_columns(
        pages, "text string, n_chars bigint", lambda: extract_batch, of="html"
    )


def main_text(html: str) -> str:
    """Return the text blocks of a page's main content in document order, separated by blank lines.

    Per-line text-to-tag ratios are smoothed, weighted by markup hints, and clustered into dense and sparse lines.
    The container with the most dense text and the fewest sparse lines is selected, with ties going to the innermost
    and earliest. Short paragraphs inside it are kept. Link lists and sparse lines that the markup identifies as
    boilerplate are dropped.
    """
    lines, elements = parse_page(html)
    ratios = text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    hints = hint_weights(lines, elements)
    weights = hints * [
        LOOSE_TEXT_WEIGHT if line.block in (*_ROOT_TAGS, "div") else 1 for line in lines
    ]
    # Use weighted smoothing so boilerplate does not raise or lower the density of neighbouring lines.
    density = weights * smoothed(weights * ratios) / smoothed(weights)
    is_dense = density >= max(
        two_means_threshold(density), LEAST_THRESHOLD * ratios.max()
    )
    if (
        container := _find_content_container(lines, elements, is_dense, weights)
    ) is None:
        return ""
    span = slice(container.start, container.stop)
    confidence = (weights if container.tag in _ROOT_TAGS else hints)[span]
    keep_mask = is_dense[span] | (
        confidence > LOOSE_TEXT_WEIGHT * confidence[is_dense[span]].max()
    )
    return "\n\n".join(
        line.text for line in _drop_menus(compress(lines[span], keep_mask))
    )


def text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return each line's log text-to-tag ratio, excluding link text. Headings take the next line's ratio if higher."""
    ratios = np.log1p([line.own_characters / max(line.tags, 1) for line in lines])
    for i in reversed(range(len(lines) - 1)):
        if lines[i].block in _HEADING_TAGS:
            ratios[i] = ratios[i : i + 2].max()
    return ratios


def smoothed(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the edges of the array."""
    output_slice = slice(len(_KERNEL) // 2, len(_KERNEL) // 2 + len(values))
    return (
        np.convolve(values, _KERNEL)[output_slice]
        / np.convolve(np.ones(len(values)), _KERNEL)[output_slice]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the threshold that separates the values into two k-means clusters.

    The lower centroid is capped at a third of the upper one, so a text-only page is not split in half.
    """
    threshold, seen = values.max() / 2, set()
    while threshold not in seen:
        seen.add(threshold)
        upper_mean = values[values >= threshold].mean()
        lower_values = values[values < threshold]
        threshold = (
            upper_mean
            + min(lower_values.sum() / max(len(lower_values), 1), upper_mean / 3)
        ) / 2
    return threshold


def _find_content_container(
    lines: list[Line],
    elements: list[Element],
    is_dense: np.ndarray,
    weights: np.ndarray,
) -> Element | None:
    """Return the top-scoring container or its enclosing ``article`` or ``main``, or None if none has content."""
    gains = weights * [
        line.own_characters + HEADLINE_GAIN * (line.block == "h1") for line in lines
    ]
    costs = [SPARSE_COST * max(line.links, 1) for line in lines]
    score_cumsum = [
        0,
        *np.where(is_dense, np.ceil(gains), np.negative(costs)).cumsum().tolist(),
    ]
    content_cumsum = [0, *(is_dense & (gains > 0)).cumsum().tolist()]
    candidates = [element for element in elements if element.tag in _CONTAINER_TAGS]
    candidates = [
        element
        for element in candidates
        if content_cumsum[element.stop] > content_cumsum[element.start]
    ]
    if not candidates:
        return None
    scores = [
        score_cumsum[element.stop] - score_cumsum[element.start]
        for element in candidates
    ]
    best, *following = candidates[scores.index(max(scores)) :]
    return next(
        (
            element
            for element in (best, *following)
            if element.start <= best.start and element.tag in ("article", "main")
        ),
        best,
    )


def _drop_menus(lines: Iterable[Line]) -> Iterator[Line]:
    """Filter out runs of link-heavy lines that contain at least ``_MIN_MENU_LINKS`` links."""
    for is_link_heavy, run in groupby(
        lines, lambda line: line.own_characters < line.link_characters / 2
    ):
        run = list(run)
        if not is_link_heavy or sum(line.links for line in run) < _MIN_MENU_LINKS:
            yield from run
