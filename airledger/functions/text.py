"""String cleaning helpers. Only space, tab, CR and LF count as whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the regex."""
    return F.regexp_like(text, F.lit(rf"(?s)\A(?:{pattern})\z"))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, treating null as an empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE_CHARS))


def has_content(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"[^ \t\r\n]")), F.lit(False))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    normalized = trim_whitespace(text)
    for char in "\t\r\n":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.when(
        normalized.contains("  "), F.regexp_replace(normalized, "  +", " ")
    ).otherwise(normalized)


def split_lines(text: Column | str) -> Column:
    """Split a string on LF or CRLF. A trailing newline does not produce an extra empty line."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.slice(
        lines,
        1,
        F.array_size(lines) - (F.try_element_at(lines, F.lit(-1)) == "").cast("int"),
    )


def slugify(name: Column | str) -> Column:
    """Lowercase a display name, replace spaces with underscores and strip trailing underscores."""
    return F.rtrim(F.replace(F.lower(name), F.lit(" "), F.lit("_")), F.lit("_"))
