"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

No stage materializes all pairs in a bucket. Exact duplicates are collapsed first. Each remaining candidate is
then compared with a single anchor, which resolves most buckets regardless of size. If a bucket is still oversized
because its anchor did not match, more anchors are sampled. Buckets that remain oversized, such as pages sharing a
template, are rebucketed by their members' rarest shingles with no loss of recall. Only buckets that still span
multiple components are compared exhaustively, in tiles that each pair two size-bounded blocks of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.components import connected_components, with_component
from airledger.llm.shingles import Shingles, band_keys, sketch
from airledger.llm.tables import (
    broadcast_if_small,
    checkpoint_small_table,
    materialize_table,
)
from airledger.llm.texts import RaggedArray, sanitize_text, with_text_columns

_LINKS_PER_BATCH = 10_000
# Filter the corpus with a broadcast join for up to this many ids. Above that, the corpus is shuffled once.
_MAX_BROADCAST_IDS = 2_000_000
_BLOCKS_PER_LIST = 1024
# A bucket with more components than fit in _CROWD_BLOCKS blocks gets up to _MORE_ANCHORS additional anchors.
_CROWD_BLOCKS, _MORE_ANCHORS = 8, 3
_MAX_LEADERS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking documents, plus the banding and block sizes used to search for links."""

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 6
    # Probability that a pair exactly at the threshold shares no band. It drops sharply above the threshold.
    miss_probability: float = 1e-6
    # Approximate limits on block size. They bound the work per task and do not affect results.
    shingles_per_block: int = 2**19
    documents_per_block: int = 512

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least ``percent``.
    Null, empty or blank texts have no shingles and no links. Rows with the same ``doc_id`` count as one document,
    which can match on any of their texts. Rows with a null id have no links or component and are always kept.
    Other columns are dropped.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sketches = materialize_table(_compute_sketches(texts, similarity), "sketches")
    rows = sketches.select("doc_id", "n_shingles")
    grouped = with_component(
        rows,
        _find_duplicate_components(texts, sketches, similarity),
        "doc_id",
        "component_id",
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each of the :func:`near_duplicate_groups`, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Only those rows are shuffled for the
    tie-break, and each task first reduces its input to one row per id. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, similarity).filter("doc_id is not null")
    affected = checkpoint_small_table(
        groups.groupBy("doc_id", "kept").count().filter("not kept or count > 1")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    repeated_ids = affected.filter("kept").select("doc_id")
    deduplicated = rows.join(
        broadcast_if_small(affected.select("doc_id"), _MAX_BROADCAST_IDS),
        "doc_id",
        "left_anti",
    )
    if not repeated_ids.isEmpty():
        versions = rows.join(
            broadcast_if_small(repeated_ids, _MAX_BROADCAST_IDS), "doc_id", "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduplicated = deduplicated.union(
            versions.withColumn("place", row_number).filter("place = 1").drop("place")
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.StringArray) -> tuple:
        sets, digests = Shingles(batch, similarity.shingle_words).hashed()
        keys = band_keys(
            sketch(sets, similarity.bands * similarity.rows_per_band), similarity.bands
        )
        return (
            sets.lengths,
            digests,
            RaggedArray.of_lengths(
                keys.ravel(), [similarity.bands] * len(batch)
            ).to_arrow(),
        )

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return with_text_columns(texts, schema, lambda: sketch_batch).drop("text")


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    exact_duplicates = checkpoint_small_table(
        _with_group_minimum(
            sketches.select("digest", "doc_id"), "digest", "doc_id"
        ).filter("doc_id > hub")
    )
    representatives = sketches.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    banded = representatives.selectExpr("explode(buckets) as bucket", "doc_id")
    members = checkpoint_small_table(_with_group_minimum(banded, "bucket", "doc_id"))
    anchors = checkpoint_small_table(
        members.groupBy("doc_id").agg(F.min("hub").alias("anchor"))
    )
    candidate_ids = broadcast_if_small(anchors.select("doc_id"), _MAX_BROADCAST_IDS)
    candidates = checkpoint_small_table(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )

    def merge_components(tiles: DataFrame, known_links: DataFrame) -> DataFrame:
        return connected_components(
            _links(tiles, candidates, similarity).union(known_links)
        )

    components = merge_components(
        _build_anchor_tiles(anchors), exact_duplicates.select("doc_id", "hub")
    )
    unresolved = _get_unresolved_members(members, components)
    for attempt in range(_MORE_ANCHORS):
        oversized_buckets = checkpoint_small_table(
            _find_oversized_buckets(
                unresolved, _CROWD_BLOCKS * similarity.documents_per_block, attempt
            )
        )
        if not oversized_buckets.count():
            break
        anchors = (
            unresolved.join(oversized_buckets, "bucket")
            .groupBy("doc_id")
            .agg(F.min("draw")["doc_id"].alias("anchor"))
        )
        components = merge_components(_build_anchor_tiles(anchors), components)
        unresolved = _get_unresolved_members(unresolved, components)
    else:
        oversized_members, other_members = (
            unresolved.join(oversized_buckets, "bucket", how)
            for how in ("left_semi", "left_anti")
        )
        anchors, rebucketed = _split_by_leaders(
            _rebucket_by_rarest_shingles(oversized_members, candidates, similarity)
        )
        components = merge_components(_build_anchor_tiles(anchors), components)
        unresolved = _get_unresolved_members(
            rebucketed.union(other_members.select(rebucketed.columns)), components
        )
    if not unresolved.count():
        return components
    min_weight = similarity.shingles_per_block // similarity.documents_per_block
    weights = sketches.select(
        "doc_id", F.greatest("n_shingles", F.lit(min_weight)).alias("weight")
    )
    return merge_components(
        _assign_tiles(
            unresolved,
            _assign_blocks(unresolved, weights, similarity.shingles_per_block),
        ),
        components,
    )


def _build_anchor_tiles(anchors: DataFrame) -> DataFrame:
    """Build one comparison tile for each pair of a document and its ``anchor``."""
    pairs = anchors.filter("doc_id != anchor")
    return pairs.selectExpr(
        "xxhash64(doc_id, anchor) as tile", "explode(array(doc_id, anchor)) as doc_id"
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, labelled with their ``component``."""
    labelled = checkpoint_small_table(
        with_component(
            members.select("bucket", "doc_id"), components, "doc_id", "component"
        )
    )
    return checkpoint_small_table(_with_group_minimum(labelled, "bucket", "component"))


def _find_oversized_buckets(
    unresolved: DataFrame, max_components: int, seed: int
) -> DataFrame:
    """Return buckets with more than ``max_components`` components, each with a randomly sampled member in ``draw``."""
    sample_key = F.struct(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    groups = unresolved.groupBy("bucket", "component").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        groups.groupBy("bucket")
        .agg(F.min(sample_key).alias("draw"), F.count("*").alias("n"))
        .filter(F.col("n") > max_components)
    )


def _rebucket_by_rarest_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket members by their rarest shingles so that every near-duplicate pair still shares a bucket.

    Uses prefix filtering (Xiao et al., 2008). With shingles sorted rarest first, a pair's rarest shared shingle falls
    in a short prefix of the larger document and an even shorter prefix of the smaller one. ``leads`` flags the
    shorter prefix, making the smaller document a leader of that bucket.
    """

    def hash_shingles(batch: pa.StringArray) -> list:
        sets, _ = Shingles(batch, similarity.shingle_words).hashed()
        return [RaggedArray(sets.values.view(np.int64), sets.bounds).to_arrow()]

    member_texts = texts.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    )
    sets = with_text_columns(
        member_texts, "shingles array<bigint>", lambda: hash_shingles
    )
    sets = checkpoint_small_table(
        sets.selectExpr("doc_id", "xxhash64(text) as version", "component", "shingles")
    )
    postings = sets.selectExpr(
        "doc_id",
        "version",
        "component",
        "bigint(size(shingles)) n",
        "explode(shingles) bucket",
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "bucket"
    )
    percent = similarity.percent
    return checkpoint_small_table(
        postings.join(
            checkpoint_small_table(
                postings.groupBy("bucket").count().filter("count > 1")
            ),
            "bucket",
        )
        .withColumn("could_share", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * could_share >= {percent} * n")
        .selectExpr(
            "bucket",
            "doc_id",
            "component",
            f"{100 + percent} * could_share >= {2 * percent} * n as leads",
        )
    )


def _split_by_leaders(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return anchor pairs for buckets with at most ``_MAX_LEADERS`` leaders, and the members of buckets with more."""
    leaders = members.filter("leads").selectExpr(
        "bucket", "doc_id as anchor", "component as anchors_component"
    )
    counts = checkpoint_small_table(leaders.groupBy("bucket").count())
    has_few_leaders = F.col("count") <= _MAX_LEADERS
    anchors = members.join(
        leaders.join(counts.filter(has_few_leaders), "bucket"), "bucket"
    )
    anchors = (
        anchors.filter("component != anchors_component")
        .select("doc_id", "anchor")
        .distinct()
    )
    return anchors, members.join(counts.filter(~has_few_leaders), "bucket").select(
        "bucket", "doc_id"
    )


def _with_group_minimum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep rows whose ``key`` has more than one distinct ``value``, and add the group minimum as ``hub``."""
    value_ranges = df.groupBy(key).agg(
        F.min(value).alias("hub"), F.max(value).alias("largest")
    )
    # Checkpoint first: Spark only splits skewed partitions when the join has no aggregate directly below it.
    return df.join(
        checkpoint_small_table(value_ranges.filter("hub < largest").drop("largest")),
        key,
    )


def _assign_blocks(
    unresolved: DataFrame, weights: DataFrame, capacity: int
) -> DataFrame:
    """Assign each unresolved document to a block: a ``slice`` of a ``family``, weighing up to about ``capacity``.

    A component too large for one block forms its own family, flagged ``is_linked`` because it is already connected.
    Other components are grouped with their lowest-id neighbour, so documents that share buckets tend to share blocks.
    """
    documents = checkpoint_small_table(
        unresolved.groupBy("doc_id", "component")
        .agg(F.min("hub").alias("hub"))
        .join(weights.distinct(), "doc_id")
    )
    components = documents.groupBy("component").agg(
        F.min("hub").alias("hub"), F.sum("weight").alias("weight")
    )
    components = checkpoint_small_table(
        components.withColumn("is_linked", F.col("weight") > capacity)
    )
    roots = connected_components(components.select("component", "hub"))
    families = with_component(components, roots, "component", "root")
    family_key = F.struct(
        "is_linked",
        F.when(F.col("is_linked"), F.col("component"))
        .otherwise(F.col("root"))
        .alias("id"),
    )
    families = checkpoint_small_table(
        families.select("component", "weight", family_key.alias("family"))
    )
    slice_counts = checkpoint_small_table(
        families.groupBy("family").agg(
            F.ceil(F.sum("weight") / capacity).alias("slices")
        )
    )
    assignments = documents.join(families.join(slice_counts, "family"), "component")
    return assignments.selectExpr(
        "doc_id", "family", "pmod(xxhash64(doc_id), slices) as slice"
    )


def _assign_tiles(unresolved: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each document to the tiles that pair its block with every block it shares a bucket with.

    Blocks of the same component are never paired, so the cost of a very large component is only its size times the
    number of outside blocks it is compared with.
    """
    blocks = blocks.selectExpr(
        "*",
        "xxhash64(family, slice) as block",
        f"slice div {_BLOCKS_PER_LIST} as list_no",
    )
    member_blocks = checkpoint_small_table(
        unresolved.select("bucket", "doc_id").join(blocks, "doc_id")
    )
    bucket_blocks = checkpoint_small_table(
        member_blocks.groupBy("bucket", "family", "list_no").agg(
            F.collect_set("block").alias("partners")
        )
    )
    block_pairs = member_blocks.drop("list_no").join(
        bucket_blocks.withColumnRenamed("family", "other"), "bucket"
    )
    return (
        block_pairs.filter("not family.is_linked or family != other")
        .groupBy("doc_id", "block", "other", "list_no")
        .agg(F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners"))
        .selectExpr("doc_id", "block", "explode(partners) as partner")
        .selectExpr(
            "xxhash64(least(block, partner), greatest(block, partner)) as tile",
            "doc_id",
        )
    )


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified links to preserve the connected components within each tile."""
    sorted_tiles = (
        tiles.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return sorted_tiles.select("tile", "doc_id", "text").mapInArrow(
        partial(_verify_candidates, similarity), "a bigint, b bigint"
    )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    tiles = (zip(*tile) for _, tile in groupby(rows, itemgetter(0)))
    links = (
        link
        for _, doc_ids, texts in tiles
        for link in _find_spanning_links(doc_ids, texts, similarity)
    )
    for link_batch in batched(links, _LINKS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*link_batch)), schema=pa.schema({"a": pa.int64(), "b": pa.int64()})
        )


def _find_spanning_links(
    doc_ids: tuple, texts: tuple, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Link each document to every group of earlier documents that contains a near duplicate of it."""
    sets = Shingles(pa.array(texts, pa.string()), similarity.shingle_words).numbered()
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.bounds[non_empty]
    sizes = sets.lengths[non_empty]
    groups = np.array(doc_ids)[non_empty]
    shingle_mask = np.zeros(len(sets.values), np.int8)
    for i in range(1, len(non_empty)):
        doc_shingles = sets.values[starts[i] : starts[i] + sizes[i]]
        shingle_mask[doc_shingles] = 1
        overlap = np.add.reduceat(
            shingle_mask.take(sets.values[: starts[i]]), starts[:i], dtype=np.int64
        )
        shingle_mask[doc_shingles] = 0
        is_near_duplicate = 100 * overlap >= similarity.percent * (
            sizes[:i] + sizes[i] - overlap
        )
        for group in set(groups[:i][is_near_duplicate].tolist()):
            yield group, int(groups[i])
            groups[:i][groups[:i] == group] = groups[i]
