"""Jobs that compile and validate the AE31 aethalometer CSV archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null
from airledger.functions.times import (
    MINUTES_PER_DAY,
    month_key,
    right_closed_hour,
    slot_number,
)
from airledger.instruments import ae31
from airledger.operators.columns import compute_once
from airledger.operators.intervals import fill_days
from airledger.plans.intake import SourceFormat, sync_from_listing
from airledger.session import cached, resolve_output_folder, run_concurrently
from airledger.sinks.editions import TableSnapshot
from airledger.sinks.tables import (
    publish_by_month,
    publish_validation_errors,
    read_published,
)
from airledger.sources.files import ZIP, read_csv_lines, read_staging
from airledger.sources.station_files import FolderListing, list_folder
from airledger.sources.tables import read_for_parsing, read_table
from airledger.sources.zips import (
    is_instrument_member,
    unreadable,
    unzip,
    explode_lines_outer,
)

LINE_KEY = ("station_id", "file_path", "line_no")


def read_checked_lines(
    spark: SparkSession, data_dir: str, layout: ae31.Layout = ae31.V54
) -> DataFrame:
    """Read the raw ``ae31_lines`` table and validate it against ``layout``."""
    return ae31.check_lines(read_for_parsing(spark, data_dir, "ae31_lines"), layout)


def compiled(checked: DataFrame, layout: ae31.Layout = ae31.V54) -> DataFrame:
    """Return deduplicated readings. Readings with the same timestamp but different values are all kept."""
    return ae31.readings(checked, "station_id", layout=layout).distinct()


def compile_channels(checked: DataFrame) -> DataFrame:
    """Return ``station_id``, both timestamps and the channels of the :func:`compiled` readings.

    The other columns are only needed for deduplication, so only their hash is shuffled.
    """
    # xxhash64 skips nulls. Readings never contain NaN or an empty device, so both are safe null sentinels.
    hash_inputs = (
        f"coalesce({name}, float('NaN'))"
        for name in ae31.V54.values[len(ae31.CHANNELS) :]
    )
    hash_expr = f"xxhash64(coalesce(device, ''), {', '.join(hash_inputs)}) as digest"
    readings = ae31.readings(checked, "station_id")
    return (
        readings.selectExpr("station_id", "dtm", "dtm_ae31", *ae31.CHANNELS, hash_expr)
        .distinct()
        .drop("digest")
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Return invalid data lines with their raw text, source location and rejection reason."""
    n_fields = ae31.count_fields().alias("n_fields")
    return checked.filter("reason is not null").select(
        *LINE_KEY, "reason", n_fields, "line_text"
    )


def _prune_line_text(checked: DataFrame) -> DataFrame:
    """Null out unused text, keeping ``text`` only for readings and ``line_text`` only for rejected lines."""
    text_cols = {
        "text": F.expr("if(is_reading, text, null)"),
        "line_text": F.expr("if(reason is null, null, line_text)"),
    }
    return checked.withColumns(text_cols)


def store_compiled(
    checked: DataFrame,
    target: str,
    layout: ae31.Layout = ae31.V54,
    incremental: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Write and return the ``target/compiled`` table, routing invalid lines to ``target/quarantine``."""
    with cached(_prune_line_text(checked)) as checked:
        readings = (
            compiled(checked, layout)
            if distinct
            else ae31.readings(checked, "station_id", layout=layout)
        )
        loaded_files = (
            checked.select("station_id", "file_path") if incremental else None
        )
        published, _ = run_concurrently(
            checked.sparkSession,
            lambda: publish_by_month(
                readings,
                f"{target}/compiled",
                ["station_id"],
                ["dtm_ae31"],
                incremental,
            ),
            lambda: publish_validation_errors(
                rejected(checked), f"{target}/quarantine", loaded_files
            ),
        )
    return published


def sync_compiled_table(
    listing: FolderListing,
    target: str,
    layout: str = "v54",
    station_id: int | None = None,
    incremental: bool = True,
    distinct: bool = True,
) -> TableSnapshot:
    """Sync ``target/compiled`` with the listed CSV files and the AE31 members of the listed ZIP archives.

    Monthly partitions are right-closed like the report's hourly windows, so no window spans two partitions.
    """
    spark = listing.spark
    layout_spec = ae31.LAYOUTS[layout]

    def read_files(files: DataFrame) -> DataFrame:
        zips = read_staging(spark, files, station_id, ZIP)
        members = unzip(zips, from_paths=True).filter(
            is_instrument_member("ae31") | ~F.col("readable")
        )
        csv_lines = read_csv_lines(spark, files, station_id).withColumn(
            "readable", F.lit(True)
        )
        checked = ae31.check_lines(
            csv_lines.unionByName(
                explode_lines_outer(members).select(csv_lines.columns)
            ),
            layout_spec,
        )
        return ae31.parse_values(_prune_line_text(checked), layout_spec)

    def build_rows(checked: DataFrame) -> DataFrame:
        readings = ae31.readings(checked, "file_path", "station_id", layout=layout_spec)
        return readings.withColumn("month", month_key(right_closed_hour("dtm")))

    error_tables = {"quarantine": rejected, "unreadable": unreadable}
    source_format = SourceFormat(
        r"\.(csv|zip)",
        read_files,
        build_rows,
        error_tables,
        (layout, station_id),
        sort_by=["dtm_ae31"],
    )
    return sync_from_listing(listing, source_format, target, incremental, distinct)


def ae31_compile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layout: str = "v54",
    station_id: int | None = None,
    incremental: bool = True,
    distinct: bool = True,
    since: str | None = None,
) -> DataFrame:
    """Compile plain and zipped CSV files found recursively under ``data_dir``, deduplicating by default.

    Folders whose date range ends before ``since`` are assumed unchanged and are not listed.
    """
    target = resolve_output_folder(spark, target, "ae31")
    snapshot = sync_compiled_table(
        list_folder(spark, data_dir, since),
        target,
        layout,
        station_id,
        incremental,
        distinct,
    )
    return read_published(spark, snapshot.path).drop("month")


def ae31_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Compile the raw aethalometer lines into one typed dataset, deduplicating by default."""
    target = resolve_output_folder(spark, target, "ae31")
    return store_compiled(
        read_checked_lines(spark, data_dir),
        target,
        incremental=incremental,
        distinct=distinct,
    )


def ae31_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return all invalid data lines with their source location and rejection reason."""
    checked = read_checked_lines(spark, data_dir)
    target = resolve_output_folder(spark, target, "ae31")
    return publish_validation_errors(rejected(checked), f"{target}/quarantine")


def ae31_read_v61(spark: SparkSession, data_dir: str, layout: str = "v61") -> DataFrame:
    """Parse lines in the 61-field layout, combining the diagnostics into one array column."""
    layout_spec = ae31.LAYOUTS[layout]
    return ae31.readings(
        read_checked_lines(spark, data_dir, layout_spec), *LINE_KEY, layout=layout_spec
    ).select(
        *LINE_KEY,
        "dtm",
        "dtm_ae31",
        *ae31.CHANNELS,
        "flow",
        F.array(*layout_spec.diagnostics).alias("diagnostics"),
    )


def ae31_file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's data lines by field count and infer its layout."""
    line_type = ae31.classify_line(ae31.strip_padding("line_text"))
    lines = compute_once(
        read_table(spark, data_dir, "ae31_lines"),
        kind=line_type,
        n_fields=ae31.count_fields(),
    )
    n_fields_v54 = ae31.V54.n_fields
    n_fields_v61 = ae31.V61.n_fields
    return (
        lines.groupBy("station_id", "file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.expr("count_if(kind = 'header') as n_headers"),
            F.expr(f"count_if(kind = 'data' and n_fields = {n_fields_v54}) as n_54"),
            F.expr(f"count_if(kind = 'data' and n_fields = {n_fields_v61}) as n_61"),
            F.expr(
                f"count_if(kind = 'data' and n_fields not in ({n_fields_v54}, {n_fields_v61})) as n_other"
            ),
        )
        .selectExpr(
            "*",
            """case when n_54 + n_61 + n_other = 0 then 'empty'
                    when n_54 > 0 and n_61 > 0 then 'mixed'
                    when n_54 > 0 then 'v54'
                    when n_61 > 0 then 'v61'
                    else 'unknown' end as layout""",
            "n_54 > 0 and n_61 + n_other = 0 as conforms",
        )
    )


def ae31_hourly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians of all 50 value columns over right-closed hourly windows, in the instrument's units."""
    summary_exprs = ", ".join(
        f"struct('{name}' as variable, count({name}) as n_values, median({name}) as median_value)"
        for name in ae31.V54.values
    )
    value_cols = (finite_or_null(name).alias(name) for name in ae31.V54.values)
    return (
        compiled(read_checked_lines(spark, data_dir))
        .select("station_id", right_closed_hour("dtm").alias("hour_start"), *value_cols)
        .groupBy("station_id", "hour_start")
        .agg(F.expr(f"array({summary_exprs})").alias("summaries"))
        .select("station_id", "hour_start", F.inline("summaries"))
    )


def black_carbon_sources(
    spark: SparkSession,
    data_dir: str,
    fossil_exponent: float = 1,
    biomass_exponent: float = 2,
) -> DataFrame:
    """Compute the hourly absorption exponent and apportion black carbon (ug/m3) to biomass burning and fossil fuel.

    Absorption decreases with wavelength as a power law, more steeply for wood smoke than for engine soot. The
    exponent is fitted to all channels with a positive median. The apportionment is the mix of the two sources that,
    given their exponents, reproduces the observed ratio of absorption at 470 and 950 nm.
    """
    if fossil_exponent == biomass_exponent:
        raise ValueError("The two sources need different exponents.")
    log_spectrum = F.array(
        *(
            F.struct(F.lit(math.log(wavelength)).alias("x"), F.log(channel).alias("y"))
            for wavelength, channel in zip(ae31.WAVELENGTHS, ae31.CHANNELS)
        )
    )

    def sum_points(term: str) -> str:
        return f"aggregate(points, 0d, (so_far, point) -> so_far + {term})"

    # Subtract the first point's log value so that equal medians give exactly zero.
    centred_x = f"(point.x - {sum_points('point.x')} / size(points))"
    slope = f"{sum_points(f'{centred_x} * (point.y - points[0].y)')} / {sum_points(f'pow({centred_x}, 2)')}"
    wavelength_ratio = 950 / 470
    fossil_ratio = wavelength_ratio**fossil_exponent
    biomass_ratio = wavelength_ratio**biomass_exponent
    share = (
        F.expr("if(b470 > 0 and ir950 > 0, b470 / ir950, null)") * wavelength_ratio
        - fossil_ratio
    ) / (biomass_ratio - fossil_ratio)
    return (
        compile_channels(read_checked_lines(spark, data_dir))
        .groupBy("station_id", right_closed_hour("dtm").alias("hour_start"))
        .agg(*ae31.channel_medians())
        .withColumn(
            "points", F.filter(log_spectrum, lambda point: point["y"].isNotNull())
        )
        .withColumn(
            "biomass_share",
            F.when(share < 1e-9, 0.0).when(share > 0.999999999, 1.0).otherwise(share),
        )
        .selectExpr(
            "station_id",
            "hour_start",
            "size(points) as n_channels",
            f"if(size(points) > 1, 1 - {slope}, null) as absorption_exponent",
            "biomass_share",
            "biomass_share * ir950 as biomass_ug",
            "(1 - biomass_share) * ir950 as fossil_ug",
        )
    )


def ae31_missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing five-minute slots per station and day, between the station's first and last reading."""
    slot_minutes = ae31.SAMPLING_MINUTES
    slots_per_day = MINUTES_PER_DAY // slot_minutes
    all_labels = ",".join(
        f"{minute // 60:02d}:{minute % 60:02d}"
        for minute in range(0, MINUTES_PER_DAY, slot_minutes)
    )
    slot = F.pmod(slot_number("dtm", slot_minutes), slots_per_day).cast("int")
    daily_slots = (
        ae31.readings(read_checked_lines(spark, data_dir), "station_id")
        .groupBy("station_id", F.to_date("dtm").alias("obs_date"))
        .agg(F.collect_set(slot).alias("filled"))
    )
    expected_slots = f"sequence(if(is_first_day, array_min(filled), 0), if(is_last_day, array_max(filled), {slots_per_day - 1}))"
    # Days with no readings fall back to the precomputed list of all slot labels.
    missing_labels = (
        f"array_join(transform(missing, slot -> split('{all_labels}', ',')[slot]), ',')"
    )
    return (
        fill_days(daily_slots, ["station_id"], "obs_date")
        .withColumn(
            "missing",
            F.expr(f"if(filled is null, null, array_except({expected_slots}, filled))"),
        )
        .selectExpr(
            "station_id",
            "obs_date",
            f"coalesce(array_size(missing), {slots_per_day}) as n_missing",
            f"coalesce({missing_labels}, '{all_labels}') as missing_slots",
        )
        .filter("n_missing > 0")
    )


JOBS = (
    ae31_compile_files,
    ae31_compile,
    ae31_quarantine,
    ae31_read_v61,
    ae31_file_layout_check,
    ae31_hourly_medians,
    black_carbon_sources,
    ae31_missing_slots,
)
