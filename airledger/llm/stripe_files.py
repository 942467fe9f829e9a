"""Persist term stripes for each corpus shard, such as a crawl, so that each text is read only once.

Stripes are additive, so any subset of shards can be audited from their stripes alone. A shard is the published table
``<folder>/<shard>``. It keeps all terms, because a term that is rare in each shard may reach the frequency threshold
across shards. A row with a null ``term`` records that a source is present, whether or not it has any terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import folders
from airledger.llm.source_divergence import (
    STRIPE_SCHEMA,
    merge_stripes,
    select_source_groups,
    compute_stripe_divergences,
    build_term_stripes,
)
from airledger.sinks.tables import (
    get_current_version,
    empty,
    find_current_version,
    publish,
)

_SHARD_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def write_shard(documents: DataFrame, folder: str, shard: str) -> DataFrame:
    """Overwrite a shard with the documents' stripes, and return the stored stripes.

    An existing shard is replaced atomically, so the write is idempotent, and empty input clears the shard.
    See :func:`airledger.llm.source_divergence.build_term_stripes` for null and duplicate handling.
    """
    if not _SHARD_NAME.fullmatch(shard):
        raise ValueError(
            f"A shard's name has to match {_SHARD_NAME.pattern}, which {shard!r} does not."
        )
    source_markers = (
        select_source_groups(documents)
        .distinct()
        .select("lang", F.array("source").alias("sources"))
    )
    shard_df = build_term_stripes(documents).unionByName(
        source_markers, allowMissingColumns=True
    )
    return publish(shard_df, f"{folder}/{shard}").filter("term is not null")


def compute_shard_divergences(
    spark: SparkSession,
    folder: str,
    shards: Iterable[str] | None = None,
    **settings: int,
) -> DataFrame:
    """Compute source divergences across shards from their stored stripes.

    The result matches ``compute_source_divergences`` on the shards' combined documents with the same ``settings``.
    ``shards`` defaults to all fully written shards. Shard names are deduplicated, and naming a shard that was never
    written raises an error.
    """
    if shards is None:
        current_versions = (
            find_current_version(spark, f"{folder}/{shard}")
            for shard in folders.list_directory(spark, folder)
        )
        versions = list(filter(None, current_versions))
    else:
        versions = [
            get_current_version(spark, f"{folder}/{shard}")
            for shard in sorted(set(shards))
        ]
    shards_df = (
        spark.read.schema(STRIPE_SCHEMA).parquet(*versions)
        if versions
        else empty(spark, STRIPE_SCHEMA)
    )
    groups = shards_df.filter("term is null").select(
        "lang", F.explode("sources").alias("source")
    )
    return compute_stripe_divergences(
        merge_stripes(shards_df.filter("term is not null")), groups, **settings
    )
