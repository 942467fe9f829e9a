"""Parse the ozone analyser's buffer downloads and merge them with its polled records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.paths import is_in_station_folder
from airledger.functions.text import full_match, has_content
from airledger.instruments import ozone
from airledger.operators.ranking import top_n_per_key
from airledger.operators.sequences import with_nearest_non_null, position_block_id
from airledger.session import cut_lineage, resolve_output_folder, run_concurrently
from airledger.sinks.files import write_text_files
from airledger.sinks.tables import append_new, read_table_or_empty
from airledger.sources.files import read_members
from airledger.sources.tables import read_for_parsing, read_table
from airledger.sources.zips import explode_member_lines

RECORDS_PER_BLOCK = 10
DOWNLOAD_PREFIX = f"{ozone.FILE_PREFIX}_all_lrec-"

_LINE_KEY = ("station_id", "seq", "line_no")
_MINUTE_KEY = ("station_id", "dtm_instrument")


def _is_fetch() -> Column:
    return full_match("cmd", ozone.FETCH_COMMAND_PATTERN)


def parse_fetched_lines(replies: DataFrame, *extra_columns: str) -> DataFrame:
    """Split replies to buffer fetch commands into numbered lines and parse each as a record where possible."""
    exploded_lines = F.posexplode(F.split(ozone.tidied(), "\n")).alias(
        "position", "line_text"
    )
    lines = replies.filter(_is_fetch()).select(
        "station_id", "seq", *extra_columns, exploded_lines
    )
    return ozone.parse_records(
        lines.withColumn("line_no", F.col("position") + 1).drop("position")
    )


def parse_download_lines(replies: DataFrame) -> DataFrame:
    """Apply :func:`parse_fetched_lines`, adding ``download``: the seq and time of the initiating count request."""
    is_download_start = F.col("cmd") == ozone.COUNT_COMMAND
    download_replies = replies.filter(is_download_start | _is_fetch()).distinct()
    download_start = F.when(is_download_start, F.struct("seq", "received_at"))
    return parse_fetched_lines(
        with_nearest_non_null(
            download_replies, ["station_id"], "seq", download_start, "download"
        ),
        "download",
    )


def ozone_buffer_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse buffer downloads into typed rows, write one zip file per download and quarantine malformed lines."""
    target = resolve_output_folder(spark, target, "ozone-downloads")
    lines = cut_lineage(
        parse_download_lines(read_table(spark, data_dir, "ozone_replies")).filter(
            has_content("line_text")
        )
    )
    download_label = F.concat_ws(
        "-", F.date_format("download.received_at", "yyyyMMddHHmmss"), "download.seq"
    )
    # Any number of fetches may precede a station's first count request, so split them into files by seq block.
    fallback_label = F.concat(F.lit("unannounced-"), position_block_id("seq"))
    file_name = F.format_string(
        f"{DOWNLOAD_PREFIX}%s.dat", F.nvl2("download", download_label, fallback_label)
    )
    output_lines = lines.select(
        is_in_station_folder(file_name).alias("file"),
        "seq",
        "line_no",
        F.col("line_text").alias("line"),
    )
    rejected_lines = lines.filter("dtm_instrument is null").select(
        *_LINE_KEY, "line_text"
    )
    run_concurrently(
        spark,
        lambda: write_text_files(
            output_lines,
            f"{target}/archive",
            ["seq", "line_no"],
            staging=f"{target}/staging",
        ),
        lambda: append_new(
            rejected_lines, f"{target}/quarantine", ["station_id"], ["seq"]
        ),
    )
    return lines.filter("dtm_instrument is not null").select(
        *_LINE_KEY,
        F.col("download.received_at").alias("download_at"),
        "dtm_instrument",
        *ozone.VALUES,
    )


def ozone_buffer_files(
    spark: SparkSession, data_dir: str, station_id: int | None = None
) -> DataFrame:
    """Read the distinct records from all plain or zipped download files under ``data_dir``."""
    members = read_members(spark, data_dir, station_id).filter(
        F.col("member_name").startswith(DOWNLOAD_PREFIX)
    )
    records = ozone.parse_records(explode_member_lines(members)).filter(
        "dtm_instrument is not null"
    )
    return records.select(*_MINUTE_KEY, *ozone.VALUES).distinct()


def ozone_download_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each buffer download's record count with the count reported by the analyser.

    ``n_records`` counts distinct records, and ``n_repeats`` counts their duplicates.
    """
    replies = read_table(spark, data_dir, "ozone_replies")
    expected_count = F.regexp_extract(
        ozone.tidied(), r"\A(\d{1,18})(?![^ \t\r\n])", 1
    ).try_cast("bigint")
    downloads = replies.filter(F.col("cmd") == ozone.COUNT_COMMAND).select(
        "station_id",
        "seq",
        F.col("received_at").alias("download_at"),
        expected_count.alias("n_announced"),
    )
    received_counts = (
        parse_download_lines(replies)
        .filter(has_content("line_text"))
        .groupBy(
            "station_id",
            F.col("download.seq").alias("seq"),
            "dtm_instrument",
            *ozone.VALUES,
        )
        .count()
        .groupBy("station_id", "seq")
        .agg(
            F.count("dtm_instrument").alias("n_records"),
            F.expr("sum(if(dtm_instrument is null, 0, count - 1)) as n_repeats"),
            F.expr("sum(if(dtm_instrument is null, count, 0)) as n_bad"),
        )
    )
    return (
        downloads.distinct()
        .join(received_counts, ["station_id", "seq"], "left")
        .fillna(0, ["n_records", "n_repeats", "n_bad"])
        .withColumn("is_complete", F.col("n_records") >= F.col("n_announced"))
    )


def _as_candidates(lines: DataFrame, origin: str) -> DataFrame:
    return lines.filter("dtm_instrument is not null").select(
        *_MINUTE_KEY, F.lit(origin).alias("origin"), "seq", "line_no", *ozone.VALUES
    )


def extract_polled_records(replies: DataFrame) -> DataFrame:
    """Extract records from poll replies, keeping duplicates."""
    return _as_candidates(
        ozone.parse_records(ozone.get_poll_replies(replies)).withColumn(
            "line_no", F.lit(1)
        ),
        "poll",
    )


def extract_buffer_records(replies: DataFrame) -> DataFrame:
    """Extract records from buffer downloads, keeping duplicates."""
    return _as_candidates(parse_fetched_lines(replies), "buffer")


def deduplicate_records(candidates: DataFrame) -> DataFrame:
    """Keep one record per station and instrument minute, preferring polled records and then the latest."""
    priority = F.struct(
        (F.col("origin") == "poll").alias("is_polled"), "seq", "line_no", "origin"
    )
    return (
        candidates.groupBy(*_MINUTE_KEY, *ozone.VALUES)
        .agg(F.max(priority).alias("rank"))
        .groupBy(*_MINUTE_KEY)
        .agg(
            F.max_by(F.struct("rank.origin", "rank.seq", *ozone.VALUES), "rank").alias(
                "best"
            ),
            F.count("*").alias("n_versions"),
        )
        .select(*_MINUTE_KEY, "best.*", "n_versions")
    )


def merge_records(records: DataFrame, target: str) -> DataFrame:
    """Idempotently append polled or downloaded records to ``target/records`` and return the table."""
    path = f"{target}/records"
    append_new(
        records.distinct(), path, ["station_id"], ["dtm_instrument"], key=_LINE_KEY
    )
    return read_table_or_empty(records.sparkSession, path, records.schema)


def ozone_backfill_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill gaps in the polled records from buffer downloads, returning one record per station and minute."""
    replies = read_for_parsing(spark, data_dir, "ozone_replies")
    target = resolve_output_folder(spark, target, "ozone")
    merge_records(extract_polled_records(replies), target)
    return deduplicate_records(merge_records(extract_buffer_records(replies), target))


def ozone_last_records(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` records per station, numbered chronologically and grouped into blocks of ten."""
    replies = read_for_parsing(spark, data_dir, "ozone_replies")
    records = deduplicate_records(
        extract_polled_records(replies).unionByName(extract_buffer_records(replies))
    )
    latest_records = top_n_per_key(
        records, ["station_id"], [F.desc("dtm_instrument")], count
    )
    record_no = F.row_number().over(
        Window.partitionBy("station_id").orderBy("dtm_instrument")
    )
    return latest_records.withColumn("record_no", record_no).selectExpr(
        "station_id",
        "record_no",
        f"int((record_no - 1) div {RECORDS_PER_BLOCK} + 1) as block_no",
        "dtm_instrument",
        *ozone.VALUES,
    )


JOBS = (
    ozone_buffer_backfill,
    ozone_buffer_files,
    ozone_download_check,
    ozone_backfill_merge,
    ozone_last_records,
)
