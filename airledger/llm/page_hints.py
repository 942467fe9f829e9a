"""Derive per-line text density weights, between 0 and 1, from hints in a page's markup."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate

import numpy as np

from airledger.llm.page_lines import Element, Line

# Weights for boilerplate, for boilerplate that may actually wrap the article, and for names that only mention boilerplate.
FURNITURE, FRAME, MENTION = 0.07, 0.4, 0.8
_BESIDE_ARTICLE, _ARTICLE_SHARE = 0.3, 0.2

_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Words in a class, id or role that indicate boilerplate, and words that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content icons inner item left links list main panel
    posts right section slot text top wrap wrapper""".split()
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PAGE_MODIFIER_PATTERN = re.compile(r"\b(has|with|no|category|tag)[-_]")


def hint_weights(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return each line's weight, the product of the weights of its enclosing elements."""
    is_headline = np.array([line.block == "h1" for line in lines])
    headlines_before = [0, *accumulate(is_headline.tolist())]
    in_article, in_main = (
        _is_inside_tag(tag, elements, lines) for tag in ("article", "main")
    )
    element_weights, last_article_start = [], -1
    for element in elements:
        contains_headline = (
            headlines_before[element.stop] > headlines_before[element.start]
        )
        contains_article = last_article_start >= element.start
        # A header inside an article is its title, not boilerplate.
        in_content = (
            in_article[element.start] or in_main[element.start]
        ) and not contains_article
        if element.tag in _BOILERPLATE_TAGS and not (
            element.tag == "header" and in_content
        ):
            element_weights.append(
                (
                    element,
                    FRAME if contains_headline and contains_article else FURNITURE,
                )
            )
        elif element.tag == "form":
            element_weights.append((element, FRAME))
        # A heading's id is generated from its text, so it does not indicate a role.
        if element.names and not re.fullmatch(r"h\d|pre", element.block):
            weight = _name_weight(element.names, "header" if in_content else "")
            element_weights.append(
                (
                    element,
                    (
                        max(weight, FRAME)
                        if contains_headline or element.tag == "main"
                        else weight
                    ),
                )
            )
        if element.tag in ("article", "main"):
            last_article_start = element.start
    weights = np.exp(
        np.maximum(
            _sum_over_ancestors(
                ((element, np.log(weight)) for element, weight in element_weights),
                lines,
            ),
            -30,
        )
    )
    content_chars = np.array([line.own_characters for line in lines]) * (weights > 0.5)
    # Rely on <article> tags unless they hold only a small share of the text, as teasers do.
    if content_chars[in_article].sum() > _ARTICLE_SHARE * content_chars.sum():
        weights[~(in_article | in_main & is_headline)] *= _BESIDE_ARTICLE
    return weights


def _name_weight(names: str, ignored_word: str) -> float:
    """Weight class, id and role names. The last word decides: "post-comments" is boilerplate, "share-price" is not."""
    weight = 1.0
    for name in names.split():
        words = [
            word
            for word in map(str.lower, _NAME_PART_PATTERN.findall(name))
            if word not in _LAYOUT_WORDS
        ]
        is_boilerplate = [
            word in _BOILERPLATE_WORDS and word != ignored_word for word in words
        ]
        if any(is_boilerplate) and not _PAGE_MODIFIER_PATTERN.search(name):
            weight = min(weight, FURNITURE if is_boilerplate[-1] else MENTION)
    return weight


def _is_inside_tag(tag: str, elements: list[Element], lines: list[Line]) -> np.ndarray:
    return (
        _sum_over_ancestors(
            ((element, 1) for element in elements if element.tag == tag), lines
        )
        > 0
    )


def _sum_over_ancestors(
    element_values: Iterable[tuple[Element, float]], lines: list[Line]
) -> np.ndarray:
    """Sum the values of each line's enclosing elements. A difference array makes the cost independent of nesting depth."""
    deltas = np.zeros(len(lines) + 1)
    for element, value in element_values:
        deltas[element.start] += value
        deltas[element.stop] -= value
    return deltas.cumsum()[:-1]
