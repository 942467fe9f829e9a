"""Tests for secret detection rules, grammar inference and redaction. All credentials used here are fake."""

import hashlib
import math
import random
import re
import string

import pytest

from airledger.llm import automata, queries, secret_scan
from airledger.llm.secret_scan import CredentialFormat, SecretScanner
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def _make_fake_secret(seed: int, prefix: str = "zq7_", length: int = 24) -> str:
    return prefix + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def _reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)
    automaton = automata.learn_automaton(
        "a" + "bc" * int(-math.log2(1 - rng.random())) + "d" for _ in range(3000)
    )
    assert len(automaton.states) == 4
    assert automaton.log_likelihood("a" + "bc" * 30 + "d") == pytest.approx(
        -31, abs=1.5
    )
    assert (
        automaton.log_likelihood("abd") == automaton.log_likelihood("abc") == -math.inf
    )


def test_learned_format_accepts_unseen_credentials_and_rejects_other_strings():
    learned_format = CredentialFormat.learn(map(_make_fake_secret, range(60)))
    assert all(
        learned_format.evidence(_make_fake_secret(seed)) > 10
        for seed in range(100, 400)
    )
    negative_examples = [
        _make_fake_secret(1, "xx7_"),
        _make_fake_secret(1, length=40),
        "1" * 28,
        "a" * 28,
        "AnOrdinaryLongIdentifierName",
    ]
    assert all(learned_format.evidence(example) < 0 for example in negative_examples)


@pytest.mark.parametrize(
    ("prefix", "alphabet", "length"), secret_scan.PUBLISHED_FORMATS
)
def test_detects_published_formats_without_keyword(prefix, alphabet, length):
    scanner = SecretScanner(secret_scan.learn_published_formats(), 10)
    rng = random.Random(5)
    for _ in range(100):
        token = prefix + "".join(rng.choices(alphabet, k=length))
        assert [span[1:] for span in scanner.scan(f"😀 see a.org/x={token}.")] == [
            (14, 14 + len(token))
        ]


def test_report_includes_rule_based_and_learned_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "ToKen",
        *"=: \"'😀é\n",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x.y-z",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "secret=" + "a" * 11,
        "secret=" + "a" * 12,
        f"{prose(0, 50_000)} token: {'0f' * 8}",
    ]
    texts += [f"just {_make_fake_secret(0, 'ghp_', 36)}"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(report, texts, strict=True):
        spans = _reference_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == formatted_spans
    assert report[-1].spans == "learned:5:45"


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    texts = [
        f"😀 Token = '{'0f' * 8}'",
        f"{'0' * 15}api_key:{'x' * 12}",
        f"AKIA{'B' * 9}TOKEN={'x' * 12}",
    ]
    docs_df = documents(spark, texts)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        "assign:2:27,hex:11:27",
        "hex:0:16,assign:15:35",
        "access:0:18,assign:13:31",
    ]
    report = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in report] == expected
    assert [row.base_sha256 for row in report] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
    assert (
        secret_scan.redact_secrets(docs_df, []).first().text == "😀 Token = '[SECRET]'"
    )


def test_redacts_standalone_secrets_using_format_learned_from_corpus(spark):
    labelled_texts = [f"api_key = '{_make_fake_secret(seed)}'" for seed in range(40)]
    texts = [
        f"use {_make_fake_secret(99)} or token={'ab12' * 5}.",
        prose(0),
        None,
        "",
        "",
        *labelled_texts,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, *range(4, 44)]), "secrets", "kind"
    )
    redacted_df = secret_scan.redact_secrets(
        docs_df, secret_scan.learn_corpus_formats(docs_df)
    )
    assert redacted_df.columns == docs_df.columns
    expected = [
        "use [SECRET] or token=[SECRET]",
        *texts[1:5],
        *["api_key = '[SECRET]'"] * 40,
    ]
    assert [row.text for row in redacted_df.collect()] == expected


@pytest.mark.parametrize("length", [300, 5000])
def test_long_credential_formats_generalise_to_unseen_lengths(spark, length):
    labelled_texts = [
        f"token={_make_fake_secret(seed, length=length)}" for seed in range(60)
    ]
    unlabelled_texts = [
        f"use {_make_fake_secret(seed, length=length + seed % 5)} here"
        for seed in range(100, 120)
    ]
    docs_df = documents(spark, [*unlabelled_texts, *labelled_texts])
    redacted_rows = secret_scan.redact_secrets(
        docs_df, secret_scan.learn_corpus_formats(docs_df)
    ).collect()
    assert [row.text for row in redacted_rows] == ["use [SECRET] here"] * 20 + [
        "token=[SECRET]"
    ] * 60


def test_logs_credential_kinds_with_too_few_examples(spark, caplog):
    rows = [
        *(("usual", _make_fake_secret(seed)) for seed in range(20)),
        ("rare", _make_fake_secret(0)),
        (None, "x"),
        ("empty", ""),
    ]
    assert (
        len(
            secret_scan.learn_formats(
                spark.createDataFrame(rows, "kind string, value string")
            )
        )
        == 1
    )
    assert "1 kinds" in caplog.text and "['rare']" in caplog.text


def test_rule_based_spans_are_also_scored(spark):
    docs_df = documents(
        spark,
        [
            f"token={_make_fake_secret(1, 'ghp_', 36)}. Order 1234567890123456, {_make_fake_secret(2, 'npm_', 36)}"
        ],
    )
    assignment_span, hex_span, learned_span = (
        secret_scan.with_secrets(docs_df, secret_scan.learn_published_formats())
        .first()
        .secrets
    )
    assert (assignment_span.kind, hex_span.kind, learned_span.kind) == (
        "assign",
        "hex",
        "learned",
    )
    assert (
        assignment_span.evidence > 10
        and hex_span.evidence is None
        and learned_span.evidence > 10
    )


def test_empty_input_returns_no_formats_or_secrets(spark):
    docs_df = documents(spark, [])
    assert (
        secret_scan.learn_formats(secret_scan.extract_labelled_credentials(docs_df))
        == []
    )
    assert secret_scan.with_secrets(docs_df, []).collect() == []
