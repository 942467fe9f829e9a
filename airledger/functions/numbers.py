"""Strict number parsing. A plain Spark cast would also accept strings such as ``2d`` or ``inf``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.text import as_column, full_match

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
NUMBER_OR_NAN_PATTERN = rf"(?:{NUMBER_PATTERN}|(?i:nan))"
HEX_PATTERN = r"[0-9A-Fa-f]{1,8}"


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number as a double, returning null for invalid input."""
    return F.when(full_match(text, NUMBER_PATTERN), as_column(text).cast("double"))


def parse_hex(text: Column | str) -> Column:
    """Parse one to eight hex digits as a bigint, returning null for invalid input."""
    return F.when(full_match(text, HEX_PATTERN), F.conv(text, 16, 10).cast("bigint"))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing non-finite values with null so aggregates skip them."""
    return F.expr(f"if(abs(`{name}`) < double('inf'), double(`{name}`), null)")


def finite_median(name: str) -> Column:
    """Compute the exact median of a group's finite values, or null if there are none.

    Intended for many small groups, such as hourly buckets. Spark's ``median`` allocates a hash table and a serializer
    per group, and that overhead dominates when each group has only a few values.
    """
    sorted_values = F.sort_array(F.collect_list(finite_or_null(name)))
    lower, upper = (
        F.get(sorted_values, F.shiftright(F.array_size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return lower / 2 + upper / 2


def fixed_decimals(name: str, decimals: int = 3) -> Column:
    """Format a column for file output with half-even rounding, ``nan`` for NaN and an empty string for null.

    Infinity is written as a literal that overflows a double, so it round-trips.
    """
    return F.expr(f"""case when `{name}` is null then ''
                 when isnan(`{name}`) then 'nan'
                 when abs(`{name}`) = double('inf') then if(`{name}` > 0, '1e999', '-1e999')
                 else format_number(`{name}`, '0.{"0" * decimals}') end""")


def power_of_ten_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio to the nearest power of ten on a log scale. Return 1 unless both operands are positive."""
    exponent = F.bround(F.log10(F.try_divide(numerator, denominator)))
    return F.when((numerator > 0) & (denominator > 0), F.pow(10.0, exponent)).otherwise(
        1.0
    )
