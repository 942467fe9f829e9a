"""Receiver-side validation of staged files: verify each revision's integrity and flag the current ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger import folders
from airledger.session import configure, cut_lineage
from airledger.sources.files import sha256_of
from airledger.sources.listing import list_files
from airledger.streaming.staging import FILE, read_manifest

_STATUS_EXPR = """case when revision is null then 'unlisted'
                  when length != size_bytes then 'size_mismatch'
                  when length = size_bytes and not is_due then 'right_size'
                  when found_sha256 is null then 'missing'
                  when found_sha256 != sha256 then 'digest_mismatch'
                  else 'intact' end"""


def staged_manifest_check(
    spark: SparkSession, data_dir: str, since: str | None = None, *, folder: str
) -> DataFrame:
    """Validate a staging ``folder``, or a copy of it, against the acquisition manifest in ``data_dir``.

    Each revision gets the status ``intact``, ``missing``, ``size_mismatch`` or ``digest_mismatch``, and ``is_current``
    marks the latest revision of each file. Files not in the manifest, including those still open, are ``unlisted``.
    Checksums are computed only for files of the expected size. Files staged before ``since`` (``yyyy-mm-dd``) skip
    the checksum and get the status ``right_size`` if their size matches.
    """
    configure(spark)
    is_current = F.col("revision") == F.max("revision").over(Window.partitionBy(*FILE))
    needs_checksum = (
        F.col("staged_at") >= date.fromisoformat(since) if since else F.lit(True)
    )
    manifest = read_manifest(spark, data_dir).withColumns(
        {"is_current": is_current, "is_due": needs_checksum}
    )
    relative_path = F.substr("path", F.lit(len(folders.qualified(spark, folder)) + 2))
    # Files can change, so materialize the result to base all statuses on a single read.
    return cut_lineage(
        manifest.join(
            list_files(spark, folder).withColumn("staged_file", relative_path),
            "staged_file",
            "full",
        )
        .repartition(spark.sparkContext.defaultParallelism, *FILE, "staged_file")
        .withColumn(
            "found_sha256",
            sha256_of(F.expr("if(is_due and length = size_bytes, path, null)")),
        )
        .selectExpr(
            *FILE,
            "revision",
            "state",
            "is_current",
            "staged_file",
            f"{_STATUS_EXPR} as status",
        )
    )


JOBS = (staged_manifest_check,)
