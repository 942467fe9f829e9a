"""Parse AE31 aethalometer data: black carbon at seven wavelengths, one CSV line every five minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import NUMBER_PATTERN, finite_median
from airledger.functions.text import full_match, has_content, trim_whitespace
from airledger.functions.times import (
    HOUR_MINUTE_PATTERN,
    ISO_SECONDS_FORMAT,
    YEAR_PATTERN,
    parse_formatted_timestamp,
    parse_timestamp,
)
from airledger.operators.columns import compute_once

# Wavelengths (nm), their measurement channels (ng/m^3) and the diagnostics reported per wavelength.
WAVELENGTHS = (370, 470, 520, 590, 660, 880, 950)
CHANNELS = ("uv370", "b470", "g520", "y590", "r660", "ir880", "ir950")
DIAGNOSTICS = ("unk", "sens_zero", "sens_beam", "ref_zero", "ref_beam", "att")
LEADING_FIELDS = ("dtm", "id", "date", "time")
SAMPLING_MINUTES = 5
NANOGRAMS_PER_MICROGRAM = 1000

# Header expected by downstream consumers of the hourly files: seven columns per channel, the fifth unnamed.
FILE_HEADER = (
    "dtm,id,date,time,UV370,B470,G520,Y590,R660,IR880,IR950,flow,"
    "UV370_1,UV370_2,UV370_3,UV370_4,,UV370_5,UV370_6,"
    "B470_1,B470_2,B470_3,B470_4,,B470_5,B470_6,"
    "G520_1,G520_2,G520_3,G520_4,,G520_5,G520_6,"
    "Y590_1,Y590_2,Y590_3,Y590_4,,Y590_5,Y590_6,"
    "R660_1,R660_2,R660_3,R660_4,,R660_5,R660_6,"
    "IR880_1,IR880_2,IR880_3,IR880_4,,IR880_5,IR880_6,"
    "IR950_1,IR950_2,IR950_3,IR950_4,,IR950_5,IR950_6"
)


@dataclass(frozen=True)
class Layout:
    """The CSV column layout: four leading fields, the channels, flow, then the diagnostics."""

    diagnostics: tuple[str, ...]

    @property
    def values(self) -> tuple[str, ...]:
        return (*CHANNELS, "flow", *self.diagnostics)

    @property
    def n_fields(self) -> int:
        return len(LEADING_FIELDS) + len(self.values)


V54 = Layout(tuple(f"{name}_{nm}" for nm in WAVELENGTHS for name in DIAGNOSTICS))
V61 = Layout(tuple(f"diagnostic{n}_{nm}" for nm in WAVELENGTHS for n in range(1, 8)))
LAYOUTS = {"v54": V54, "v61": V61}


def strip_padding(line: Column | str) -> Column:
    """Remove the spaces and double quotes that the instrument adds to a line."""
    return F.replace(F.replace(line, F.lit(" ")), F.lit('"'))


def classify_line(stripped_line: Column) -> Column:
    """Classify a line, with padding already stripped, as ``header``, ``data`` or ``blank``."""
    is_header = stripped_line.startswith("dtm,")
    return (
        F.when(is_header, "header")
        .when(has_content(stripped_line), "data")
        .otherwise("blank")
    )


def prepend_arrival_time(arrival_time: Column | str, raw_line: Column | str) -> Column:
    """Convert a raw serial line to its storage format by prepending the arrival timestamp."""
    return F.concat(
        F.date_format(arrival_time, ISO_SECONDS_FORMAT),
        F.lit(","),
        trim_whitespace(raw_line),
    )


def count_fields(line_col: str = "line_text") -> Column:
    """Count the fields in a line as the number of commas plus one."""
    return F.expr(
        f"octet_length({line_col}) - octet_length(replace({line_col}, ',')) + 1"
    )


def check_lines(lines: DataFrame, layout: Layout = V54) -> DataFrame:
    """Validate lines against the layout.

    Adds ``kind``, the stripped ``text``, ``device``, ``dtm``, ``dtm_ae31``, ``is_reading``
    and a rejection ``reason`` for invalid data lines.
    """
    text = F.col("text")
    leading_fields = F.col("_leading")
    instrument_time = F.concat_ws(
        " ", F.get(leading_fields, 2), F.get(leading_fields, 3)
    )
    split_df = lines.withColumn("text", strip_padding("line_text")).withColumn(
        "_leading", F.split(F.substring_index(text, ",", len(LEADING_FIELDS)), ",")
    )
    checked = compute_once(
        split_df,
        dtm=parse_timestamp(F.get(leading_fields, 0)),
        dtm_ae31=parse_formatted_timestamp(
            instrument_time,
            rf"\d\d?-[A-Za-z]{{3}}-{YEAR_PATTERN} {HOUR_MINUTE_PATTERN}",
            "d-MMM-yyyy HH:mm",
        ),
        _numeric=full_match(
            text,
            rf"[^,]*+(?:,[^,]*+){{3}}(?:,(?:{NUMBER_PATTERN})?+){{{len(layout.values)}}}",
        ),
    ).withColumn(
        "is_reading", F.expr("_numeric and dtm is not null and dtm_ae31 is not null")
    )
    reason = (
        F.when(F.expr("is_reading or kind != 'data'"), F.lit(None))
        .when(count_fields() != layout.n_fields, "field_count")
        .when(F.isnull("dtm"), "bad_stamp")
        .when(F.isnull("dtm_ae31"), "bad_instrument_time")
        .otherwise("bad_number")
    )
    classified_df = checked.withColumns(
        {
            "kind": classify_line(text),
            "device": F.nullif(F.get(leading_fields, 1), F.lit("")),
        }
    )
    return classified_df.withColumn("reason", reason).drop("_leading", "_numeric")


def parse_values(checked: DataFrame, layout: Layout = V54) -> DataFrame:
    """Replace ``text`` from :func:`check_lines` with parsed values, so persisted lines are parsed only once."""
    # Parse the channels separately from the diagnostics, which many jobs never read.
    channels_expr = f"substring_index(substring_index(text, ',', {len(LEADING_FIELDS + CHANNELS)}), ',', -{len(CHANNELS)})"
    other_fields = layout.values[len(CHANNELS) :]
    parsed_cols = {
        "_channels": _parse_floats(F.expr(channels_expr), CHANNELS),
        "_others": _parse_floats(
            F.substring_index("text", ",", -len(other_fields)), other_fields
        ),
    }
    return checked.withColumns(parsed_cols).drop("text")


def readings(checked: DataFrame, *keep: str, layout: Layout = V54) -> DataFrame:
    """Return the valid lines from :func:`check_lines` or :func:`parse_values` as typed rows with float32 values."""
    valid_df = checked.filter("is_reading")
    parsed_df = (
        parse_values(valid_df, layout) if "text" in valid_df.columns else valid_df
    )
    return parsed_df.select(
        *keep, "dtm", "device", "dtm_ae31", "_channels.*", "_others.*"
    )


def _parse_floats(text: Column, field_names: tuple[str, ...]) -> Column:
    return F.from_csv(text, ", ".join(f"{name} float" for name in field_names))


def channel_medians() -> list[Column]:
    """Build aggregate expressions for the median of each channel's finite values, in micrograms per cubic meter."""
    return [
        (finite_median(name) / NANOGRAMS_PER_MICROGRAM).alias(name) for name in CHANNELS
    ]
