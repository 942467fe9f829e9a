"""Detect credentials using fixed regex rules and formats learned from labelled examples."""

from __future__ import annotations

import logging
import math
import random
import re
import statistics
import string
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm import automata
from airledger.llm.tables import checkpoint_small_table
from airledger.llm.texts import sanitize_text, with_text_columns


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` holds the secret, which must have at least ``min_length`` characters."""

    pattern: str
    group: int
    min_length: int


class Span(NamedTuple):
    """A secret's location as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": SecretRule(_ASSIGNMENT_PATTERN, 2, 12),
    "access": SecretRule("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": SecretRule("[0-9a-f]{16,}", 0, 16),
}
LEARNED_KIND = "learned"

_ALPHANUMERIC = string.ascii_letters + string.digits
# Widely documented token formats: the prefix, then the alphabet and length of the random part.
PUBLISHED_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC + "-_", 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk_live_", _ALPHANUMERIC, 24),
)

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_MIN_EXAMPLES = 8
# Assume at least this much relative variation in length, even if all examples have the same length.
_MIN_LOG_LENGTH_STDDEV = 0.03
_MOST_BITS_PER_CHARACTER = math.log2(len(_ALPHANUMERIC + "+/_.=-"))
# After a format's prefix, letters and digits are passed to the automaton as these character classes.
_CHARACTER_CLASSES = {
    character: members
    for members in (
        string.digits,
        "abcdef",
        "ABCDEF",
        string.ascii_lowercase[6:],
        string.ascii_uppercase[6:],
    )
    for character in members
}
_ALPHABETS = {
    character: members
    for members in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for character in members
}


@dataclass(frozen=True)
class CredentialFormat:
    """The grammar and log-normal length distribution of one kind of credential."""

    prefixes: frozenset[str]
    shortest_example: int
    log_length: statistics.NormalDist
    automaton: automata.Automaton

    @classmethod
    def learn(
        cls, examples: Iterable[str], lengths: Iterable[int] | None = None
    ) -> CredentialFormat:
        """Infer a format. Prefixes shared by at least 20% of the examples (minimum five) are learned as literals.

        If the examples are truncated, ``lengths`` gives the original credential lengths.
        """
        examples = sorted(set(examples))
        prefix_counts = Counter(
            example[:end] for example in examples for end in range(1, len(example))
        )
        prefixes = frozenset(
            prefix
            for prefix, count in prefix_counts.items()
            if count >= max(len(examples) / 5, 5)
        )
        logs = list(map(math.log, lengths or map(len, examples)))
        log_length = statistics.NormalDist(
            statistics.fmean(logs), max(statistics.pstdev(logs), _MIN_LOG_LENGTH_STDDEV)
        )
        automaton = automata.learn_automaton(
            (_to_symbols(example, prefixes) for example in examples), open_ended=True
        )
        return cls(prefixes, min(map(len, examples)), log_length, automaton)

    def length_evidence(self, length: int) -> float:
        """Return the log2 likelihood ratio of ``length`` to the typical length.

        The result is never positive, so length alone cannot flag a secret.
        """
        return (
            -(self.log_length.zscore(math.log(length)) ** 2) / (2 * math.log(2))
            if length
            else -math.inf
        )

    def evidence(self, candidate: str) -> float:
        """Return the candidate's log-likelihood ratio, in bits, under this format versus a random baseline.

        The baseline samples uniformly from the alphabets the candidate uses, so a plain word or number gains nothing.
        """
        symbols = _to_symbols(candidate, self.prefixes)
        length = len(candidate)
        log_likelihood = self.automaton.log_likelihood(symbols) + self.length_evidence(
            length
        )
        if log_likelihood == -math.inf:
            return log_likelihood
        alphabet_size = sum(
            map(len, {_ALPHABETS.get(character, character) for character in candidate})
        )
        return (
            log_likelihood
            - sum(math.log2(len(members)) for members in symbols)
            + length * math.log2(alphabet_size)
        )


def learn_published_formats() -> list[CredentialFormat]:
    """Learn formats from randomly generated examples of ``PUBLISHED_FORMATS``."""
    rng = random.Random(0)
    return [
        CredentialFormat.learn(
            prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(100)
        )
        for prefix, alphabet, length in PUBLISHED_FORMATS
    ]


def learn_corpus_formats(documents: DataFrame) -> list[CredentialFormat]:
    """Return the published formats plus formats learned from rule matches across the corpus."""
    return [
        *learn_published_formats(),
        *learn_formats(extract_labelled_credentials(documents)),
    ]


def extract_labelled_credentials(documents: DataFrame) -> DataFrame:
    """Extract the ``kind`` and ``value`` of strings identified as credentials by their key name or prefix."""
    candidate_docs = documents.filter(
        "contains(text, '=') or contains(text, ':') or contains(text, 'AKIA')"
    )
    rule_matches = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(sanitize_text(), F.lit(pattern), group).alias("found"),
        )
        for kind, (pattern, group, _) in RULES.items()
        if kind != "hex"
    ]
    values = candidate_docs.select(F.inline(F.array(*rule_matches))).selectExpr(
        "kind", "explode(found) as value"
    )
    return values.filter(F.length("value") >= RULES["assign"].min_length)


def learn_formats(
    credentials: DataFrame, max_examples: int = 2000, chars_per_end: int = 256
) -> list[CredentialFormat]:
    """Learn one format per ``kind`` from the ``value`` strings, which may have any length.

    Formats are fitted on a hash-based sample of at most ``max_examples`` rows, roughly balanced across kinds.
    Very long credentials are truncated to their first and last ``chars_per_end`` characters, and their original
    length is recorded. Kinds with too few examples are logged in a warning. Null and empty values are ignored,
    duplicates are dropped, and an empty table yields no formats.
    """
    distinct = checkpoint_small_table(
        credentials.select("kind", "value")
        .filter("kind is not null and value != ''")
        .distinct()
    )
    kind_counts = checkpoint_small_table(distinct.groupBy("kind").count())
    sample_key = F.shiftrightunsigned(F.xxhash64("value"), 1).cast("double") * F.col(
        "count"
    )
    head_and_tail = F.concat(
        F.left("value", F.lit(chars_per_end)), F.right("value", F.lit(chars_per_end))
    )
    truncated = F.when(F.length("value") > 2 * chars_per_end, head_and_tail).otherwise(
        F.col("value")
    )
    sample = distinct.join(kind_counts, "kind").select(
        sample_key, "kind", truncated, F.length("value")
    )
    examples = defaultdict(list)
    for _, kind, *example in sample.orderBy(1, 2, 3).limit(max_examples).collect():
        examples[kind].append(example)
    learned = {
        kind: CredentialFormat.learn(*zip(*rows))
        for kind, rows in examples.items()
        if len(rows) >= _MIN_EXAMPLES
    }
    if n_skipped := kind_counts.count() - len(learned):
        logging.getLogger(__name__).warning(
            "%d kinds of credentials have too few examples to be learned, among them %s.",
            n_skipped,
            sorted(examples.keys() - learned.keys()),
        )
    return list(learned.values())


def with_secrets(
    documents: DataFrame, formats: Sequence[CredentialFormat], min_evidence: float = 10
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each span in the full ``text``, sorted by start and kind.

    Matches of ``RULES`` are always included. Any other token that scores at least ``min_evidence`` bits under some
    format is added with kind ``learned``. Each span has the ``evidence`` of its best-scoring format (null if none can
    produce it), which distinguishes a real key from a long number that merely matches a rule. ``match_start`` is the
    offset of the full match: the start of the name for an assignment, and ``start`` otherwise.

    Null or empty text has no spans. Rows are scanned independently and keep their other columns, including nulls.
    No shuffle is required.
    """
    scanner = SecretScanner(formats, min_evidence)

    def score_spans(text: str, spans: list[Span]) -> list[tuple]:
        match_starts = scanner.matches(text)
        return [
            (
                *span,
                scanner.evidence(text[span.start : span.end].rstrip(".")),
                match_starts.get(span, span.start),
            )
            for span in spans
        ]

    def scan_batch(texts: pa.StringArray) -> list:
        return [
            [
                score_spans(text.as_py(), spans) if spans else []
                for text, spans in zip(texts, scanner.scan_all(texts))
            ]
        ]

    output_schema = "secrets array<struct<kind: string, start: int, end: int, evidence: double, match_start: int>>"
    return with_text_columns(documents, output_schema, lambda: scan_batch)


def redact_secrets(
    documents: DataFrame,
    formats: Sequence[CredentialFormat],
    min_evidence: float = 10,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each region of ``text`` detected by :func:`with_secrets` with ``placeholder``.

    All rows and columns are preserved. Null text and text without secrets are left unchanged.
    """
    scanner = SecretScanner(formats, min_evidence)

    def redact(texts: pa.StringArray) -> list:
        batch_spans = scanner.scan_all(texts)
        return [
            [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in zip(texts, batch_spans)
            ]
        ]

    redacted = with_text_columns(
        documents.select("text", F.struct("*").alias("row")),
        "text string",
        lambda: redact,
    )
    return redacted.select(
        F.col("row").withField("text", F.coalesce("text", "row.text")).alias("row")
    ).select("row.*")


class SecretScanner:
    """Scans text for secrets using the regex rules and the given credential formats."""

    def __init__(self, formats: Sequence[CredentialFormat], min_evidence: float):
        self._formats = list(formats)
        self._min_evidence = min_evidence
        self._rules = [
            (kind, re.compile(rule.pattern, re.ASCII), rule)
            for kind, rule in RULES.items()
        ]
        # Skip tokens shorter than both the rules' minimum length and the shortest labelled example.
        min_length = min(
            [RULES["assign"].min_length, *(fmt.shortest_example for fmt in formats)]
        )
        # A candidate is a whole token without trailing dots, or part of a token, as in key=value or a path.
        self._candidates = [
            re.compile(rf"{_TOKEN_CHAR_PATTERN}{{{min_length},}}"),
            re.compile(rf"[A-Za-z0-9_-]{{{min_length},}}"),
        ]
        self._worth_a_look = rf"{_TOKEN_CHAR_PATTERN}{{{min_length}}}"

    def scan_all(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return the secret spans of each text. A fast prefilter skips texts with no sufficiently long token."""
        candidate_mask = pc.match_substring_regex(texts, self._worth_a_look).to_pylist()
        return [
            self.scan(text.as_py()) if has_candidate else []
            for text, has_candidate in zip(texts, candidate_mask)
        ]

    def matches(self, text: str) -> dict[Span, int]:
        """Map each span found by the rules to the start offset of its full match."""
        return {
            Span(kind, *match.span(rule.group)): match.start()
            for kind, pattern, rule in self._rules
            for match in pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        }

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans of one text, sorted by start offset and then rule order."""
        spans = list(self.matches(text))
        matches_format = cache(self._fits)
        for pattern in self._candidates:
            spans.sort(key=lambda span: span.start)
            starts = [span.start for span in spans]
            max_ends = [0, *accumulate((span.end for span in spans), max)]
            for match in pattern.finditer(text):
                candidate = match[0].rstrip(".")
                start = match.start()
                if max_ends[bisect_right(starts, start)] < start + len(
                    candidate
                ) and matches_format(candidate):
                    spans.append(Span(LEARNED_KIND, start, start + len(candidate)))
        return sorted(spans, key=lambda span: span.start)

    def evidence(self, candidate: str) -> float | None:
        """Return the highest :meth:`CredentialFormat.evidence`, or None if no format can produce the candidate."""
        return max(
            filter(math.isfinite, (fmt.evidence(candidate) for fmt in self._formats)),
            default=None,
        )

    def _fits(self, candidate: str) -> bool:
        return any(
            fmt.evidence(candidate) >= self._min_evidence
            for fmt in self._possible_at(len(candidate))
        )

    def _possible_at(self, length: int) -> Iterator[CredentialFormat]:
        """Return the formats under which a token of this length could reach the evidence threshold."""
        min_length_evidence = self._min_evidence - length * _MOST_BITS_PER_CHARACTER
        return (
            fmt
            for fmt in self._formats
            if fmt.length_evidence(length) >= min_length_evidence
        )


def _to_symbols(value: str, prefixes: frozenset[str]) -> list[str]:
    """Convert a value to automaton symbols: literal characters within a known prefix, then character classes."""
    prefix_len = 0
    while prefix_len < len(value) and value[: prefix_len + 1] in prefixes:
        prefix_len += 1
    return [
        *value[:prefix_len],
        *(
            _CHARACTER_CLASSES.get(character, character)
            for character in value[prefix_len:]
        ),
    ]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments = [text[: spans[0].start]]
    cursor = spans[0].end
    for _, start, end in spans:
        if start > cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])
