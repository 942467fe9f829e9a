"""Test main-text extraction on sample and synthetic HTML pages."""

import html
import math
import random
import re

import numpy as np
import pytest

from airledger.llm import html_extraction, queries
from airledger.llm.html_extraction import (
    main_text,
    smoothed,
    two_means_threshold,
    with_main_text,
)
from airledger.llm.tables import read_corpus
from tests.llm.corpus import prose, with_conflicting_columns

A, B = prose(1, 80), prose(2, 60)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)


def _article_text(page: str) -> str:
    blocks = re.split("</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1])
    texts = (
        " ".join(html.unescape(re.sub("<b>|<br>", " ", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_corpus(spark, sample_dir, "pages").collect():
        text = _article_text(page.html)
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_density_clustering_finds_article_without_semantic_markup(
    spark, sample_dir, monkeypatch
):
    pages = [row.html for row in read_corpus(spark, sample_dir, "pages").collect()]
    stripped_pages = [
        re.sub("(</?)(article|nav|footer)", r"\1div", page.replace(' class="ad"', ""))
        for page in pages
    ]

    def compute_accuracy() -> float:
        return np.mean(
            [
                main_text(page) == _article_text(original)
                for page, original in zip(stripped_pages, pages)
            ]
        )

    assert compute_accuracy() >= 0.99
    monkeypatch.setattr(html_extraction, "two_means_threshold", lambda _: 0)
    monkeypatch.setattr(html_extraction, "LEAST_THRESHOLD", 0)
    assert compute_accuracy() == 0


def test_smoothing_preserves_short_dialogue_lines(monkeypatch):
    dialogue = [line for n in range(4) for line in ("No.", prose(n, 12))]
    page = (
        f"{LINKS}<div><div><p>{A}<p>{B}</div><div><p>{'<p>'.join(dialogue)}</div></div>"
    )
    assert main_text(page) == "\n\n".join([A, B, *dialogue])
    monkeypatch.setattr(html_extraction, "smoothed", lambda values: values)
    assert main_text(page) == "\n\n".join([A, B])


def _reference_paragraphs(divs: list[list[str]]) -> list[str]:
    """Return the expected main-text paragraphs for a page given as one list of paragraphs per div."""
    texts = [text for div in divs for text in div]
    ratios = [
        math.log1p(len(text) / (1 if pos else 2))
        for div in divs
        for pos, text in enumerate(div)
    ]
    density = []
    for i in range(len(ratios)):
        weights = {
            j: math.exp(-((j - i) ** 2) / 2)
            for j in range(len(ratios))
            if abs(j - i) <= 3
        }
        density.append(
            sum(ratios[j] * weight for j, weight in weights.items())
            / sum(weights.values())
        )
    threshold = max(density) / 2
    for _ in range(100):
        upper_mean = np.mean([value for value in density if value >= threshold])
        threshold = (
            upper_mean
            + min(
                np.mean([value for value in density if value < threshold] or 0),
                upper_mean / 3,
            )
        ) / 2
    paragraph_scores = iter(
        [
            len(text) if value >= threshold else -80
            for text, value in zip(texts, density)
        ]
    )
    div_scores = [sum(next(paragraph_scores) for _ in div) for div in divs]
    return (
        texts
        if sum(div_scores) > max(div_scores)
        else divs[div_scores.index(max(div_scores))]
    )


def test_random_pages_match_reference_implementation():
    rng, n_partial_pages = random.Random(0), 0
    for _ in range(300):
        sizes = [
            [rng.randint(1, max_words) for _ in range(rng.randint(1, 9))]
            for max_words in rng.choices([1, 30], k=3)
        ]
        divs = [
            [prose(rng.random(), size) for size in word_counts]
            for word_counts in [*sizes, [60, 60]]
        ]
        rng.shuffle(divs)
        expected = _reference_paragraphs(divs)
        assert main_text(
            "".join(f"<div><p>{'<p>'.join(div)}</div>" for div in divs)
        ) == "\n\n".join(expected)
        n_partial_pages += expected in divs
    assert 30 < n_partial_pages < 270


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<article><p>{A}<section id='social-history'><h2>Then</h2><p>No.</section></article>",
            [A, "Then", "No."],
        ),
        (
            f"<article><p>{A}</p><section id='related-work'><p>{B}</section></article>",
            [A, B],
        ),
        (
            f"<p>{A} <span class='share-price'>42 EUR</span> <i class='ad'>b</i>",
            [f"{A} 42 EUR b"],
        ),
        (f"{LINKS}<main><header><h1>T</h1></header><p>{A}</p></main>", ["T", A]),
        (
            f"{LINKS}<main><header><h1>T</h1></header><article><p>{A}</p></article></main>",
            ["T", A],
        ),
        (f"{LINKS}<div><p>{B}</p><div>{f'<p>{A}' * 6}</div></div>", [B, *[A] * 6]),
        (f"<form>{LINKS}<h2>T</h2><p>{A}</p></form>", ["T", A]),
        (f"<form><h1>T</h1><p>{A[:239]}.</p></form>", ["T", f"{A[:239]}."]),
        ("<form><h1>T</h1><p>Short.</p></form>", ["T", "Short."]),
        (f"<div class='sidebar'><h1>T</h1><p>{A}</p></div>", ["T", A]),
        (f"<div><p>{A}<p>{B}</div>{LINKS * 2}<div><p>{A.upper()}<p>{B}</div>", [A, B]),
    ],
    ids="history related inline title title_outside lead form form_240 form_short misnamed tie".split(),
)
def test_markup_and_length_heuristics_preserve_article_content(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div>{LINKS}</div><div><i>Buy</i> <b>now</b></div><div><h2>Title</h2><p>{A}<p>Yes.<p>{B}</div>"
            f"<div>{LINKS}<span>All rights reserved</span></div>",
            ["Title", A, "Yes.", B],
        ),
        (
            f"<header>{B}</header><div class='cookieNotice'>{B}</div><main><article><header><h1>T</h1></header>"
            f"<div><p>{A}</p><div class='ad'>{B}</div><p>Last</p>{LINKS}</div><footer>By me</footer></article>"
            f"<section id='comments'><article><p>{A}{A}</p></article></section></main><aside>{A}</aside>",
            ["T", A, "Last"],
        ),
        (
            f"<div><article><h1><a href=/>T</a></h1><p>{B}</article><div><p>{A}<p>{A}</div></div>",
            ["T", B],
        ),
        (f"<table><tr><td>{LINKS}<td><p>{A}<p>{B}<td>{LINKS}Imprint</table>", [A, B]),
        (
            f"<body class='menu'><div class='has-sidebar'><p>{A}</p><form>{B}</form><p hidden>x</p></div>",
            [A],
        ),
        (
            f"<form><main><p>{A}</p><ul><li>one<li>two</ul></main></form>",
            [A, "one", "two"],
        ),
        (
            "<p>un<b>bro</b>ken &amp;amp; <a href=x>a</a><br>b&nbsp;\n&#x1F600;<!-- no -->",
            ["unbroken &amp; a b 😀"],
        ),
        (
            "<script>a = '</p>'</script><style>p {}</style><![odd]></div></p>plain",
            ["plain"],
        ),
        (f"<nav>{A}</nav>{LINKS}", []),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids="no_hints furniture unmarked_comments table layout_hints wrapped inline broken no_content extreme".split(),
)
def test_extracts_main_text_from_synthetic_pages(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "frame",
    [
        f"<body><form id='page'><nav>{B}</nav><div>%s</div><footer>{B}</footer></form><div>Imprint</div>",
        f"<div class='content-sidebar-wrap'><article>%s</article><div class='sidebar'>{A}{A}</div></div>",
        f"<form><article class='post comments-open'>%s<div id='comments'>{A}{A}</div></article></form>",
        f"<header>{LINKS}<article>%s</article>",
    ],
    ids="form layout_class article_class header_left_open".split(),
)
def test_extracts_article_inside_boilerplate_like_wrapper(frame):
    assert main_text(frame % f"<h1>T</h1><p>{A}<p>{B}") == "\n\n".join(["T", A, B])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<form><h1>Terms</h1><p>{A}</p></form><article><p>Short.</p></article>",
            "Short.",
        ),
        (
            f"<div class='cookie'><form><h1>Privacy</h1><p>{A}{A}</p></form></div><div><p>{B}</p></div>",
            B,
        ),
        (
            f"<noscript><div class='page-notice'><h1>Sorry</h1><p>{A}</p></div></noscript>",
            "",
        ),
        (
            f"<header><h1>Site</h1><p>Its motto</p></header><div class='post-comments'><p>{A}</p></div>",
            "",
        ),
    ],
    ids="beside_an_article notice never_shown no_article".split(),
)
def test_excludes_boilerplate_with_heading(page, text):
    assert main_text(page) == text


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = [0, 0, 2, 0, 0, 0, 6, 1, 6, 6, 0, 0]
    density = smoothed(ratios)
    assert [
        n
        for n, ratio in enumerate(ratios)
        if ratio and density[n] >= two_means_threshold(density)
    ] == [6, 7, 8, 9]


def test_with_main_text_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{A}' * 5000}"
    pages = spark.createDataFrame(
        [(None, None), (1, ""), (2, "é"), (2, "é"), (3, long_page)],
        "page_id bigint, html string",
    )
    extracted_df = with_main_text(with_conflicting_columns(pages, "text", "n_chars"))
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "é",
        "é",
        "\n\n".join([A] * 5000),
    ]
    assert with_main_text(pages.limit(0)).collect() == []
