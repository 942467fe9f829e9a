"""Detect benchmark contamination in documents using word-level approximate matching."""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tables import columns_except
from airledger.llm.texts import Kernel, sanitize_text, with_text_columns
from airledger.session import resolve_output_folder

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|\w")
_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int, is_short: boolean>>"
_MAX_BROADCAST_MATCHES = 200_000
# Segments shared by more items than this are avoided where possible; otherwise their items are prefiltered in bulk.
_SHARED_SEGMENT_THRESHOLD = 16


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents."""

    # Maximum word substitutions, deletions and insertions, as a percentage of the item's word count.
    error_percent: int = 25
    # Shorter items may be common phrases. Their matches are reported but do not flag a document as contaminated.
    min_item_words: int = 5
    # Approximate size of each broadcast benchmark shard. Bounds memory usage without affecting results.
    bytes_per_shard: int = 4 * 2**20


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, the ``item_id`` and minimum ``edits`` of each item anywhere in ``text``.

    Texts are tokenized with :func:`words`, so case, punctuation and spacing are ignored. An item matches if some span
    of the document is within its maximum word edit distance. Matches flagged ``is_short`` do not count as
    contamination. Null and empty texts never match, on either side. Benchmark items are deduplicated, duplicate
    documents each get a result, and null ids are preserved.

    A task holds one benchmark shard at a time, so the corpus is scanned once per shard. Only matches are stored
    between passes, and the corpus is shuffled only if there are too many matches to broadcast.
    """
    passthrough_columns = columns_except(documents.columns, ["contaminated", "matches"])
    *earlier_shards, last_shard = _shard_benchmark(benchmark, config.bytes_per_shard)
    result_df = _with_matches(
        documents.select("text", F.struct(*passthrough_columns).alias("row")),
        _broadcast_shard(last_shard),
        config,
    )
    matches = F.col("matches")
    if earlier_shards:
        result_df = result_df.join(
            _matches_by_text(documents, earlier_shards, config),
            _text_digest() == F.col("digest"),
            "left",
        )
        matches = F.concat(matches, F.coalesce("earlier", F.array()))
    return result_df.withColumn(
        "matches", F.sort_array(F.array_distinct(matches))
    ).select(
        "row.*",
        F.exists("matches", lambda match: ~match["is_short"]).alias("contaminated"),
        "matches",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Filter out contaminated documents, leaving all input columns unchanged."""
    flagged_df = with_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, config
    )
    return flagged_df.filter("not contaminated").select("row.*")


def words(text: str) -> list[str]:
    """Tokenize text into runs of letters and digits after NFKC normalization and case folding."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def fewest_edits(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any span of the text (Myers, 1999).

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & full_mask
    return min_distance


class ItemIndex:
    """Index of benchmark items, each split into ``max_edits + 1`` segments so that any match contains one exactly."""

    def __init__(self, items: Iterable[tuple[int | None, str]], config: MatchConfig):
        tokenized_items = (
            (item_id, list(map(sys.intern, words(text)))) for item_id, text in items
        )
        self._min_words = config.min_item_words
        self._items = [
            (item_id, item, min(len(item) * config.error_percent // 100, len(item) - 1))
            for item_id, item in tokenized_items
            if item
        ]
        self._pieces = ahocorasick.Automaton()
        for segment, postings in self._owners().items():
            self._pieces.add_word(
                segment,
                (
                    _SharedSegmentGroup(postings, self._items)
                    if len(postings) > _SHARED_SEGMENT_THRESHOLD
                    else postings
                ),
            )
        self._pieces.make_automaton()

    def _owners(self) -> dict[str, list[tuple[int, int]]]:
        """Build an inverted index from each segment to its postings: (item index, end position in the item)."""
        segment_counts = Counter(
            segment
            for _, item, max_edits in self._items
            for segment, _ in _split_into_segments(item, range(len(item)), max_edits)
        )
        inverted_index = defaultdict(list)
        for item_index, (_, item, max_edits) in enumerate(self._items):
            segments = _split_into_segments(item, range(len(item)), max_edits)
            rare_positions = [
                position
                for segment, span in segments
                if segment_counts[segment] <= _SHARED_SEGMENT_THRESHOLD
                for position in span
            ]
            for segment, span in (
                _split_into_segments(item, rare_positions, max_edits)
                if 2 * (max_edits + 1) <= len(rare_positions) < len(item)
                else segments
            ):
                inverted_index[segment].append((item_index, span.stop))
        return inverted_index

    def search(self, text: str) -> list[tuple[int | None, int, bool]]:
        """Return the id, minimum edit distance and ``is_short`` flag of each matching item."""
        tokens = words(text)
        hits = list(self._pieces.iter(_spaced(tokens))) if self._items else []
        if not hits:
            return []
        word_ends = list(accumulate(len(word) + 1 for word in tokens))
        starts_by_item = defaultdict(set)
        for end_offset, postings in hits:
            end = bisect_right(word_ends, end_offset)
            for item_index, end_in_item in (
                postings.possible(tokens, end)
                if isinstance(postings, _SharedSegmentGroup)
                else postings
            ):
                starts_by_item[item_index].add(end - end_in_item)
        matches = []
        for item_index, candidate_starts in starts_by_item.items():
            item_id, item, max_edits = self._items[item_index]
            windows = _merged(
                (max(start - max_edits, 0), start + len(item) + max_edits)
                for start in sorted(candidate_starts)
            )
            spans = (tokens[start:end] for start, end in windows)
            # Prune by lower bound: each item word missing from a span costs one edit.
            candidates = (
                span
                for span in spans
                if sum(map(set(span).__contains__, item)) >= len(item) - max_edits
            )
            if (
                edits := min(
                    (fewest_edits(item, span) for span in candidates), default=len(item)
                )
            ) <= max_edits:
                matches.append((item_id, edits, len(item) < self._min_words))
        return matches


def _split_into_segments(
    item: list[str], selective_positions: Sequence[int], max_edits: int
) -> list[tuple[str, range]]:
    """Split an item into ``max_edits + 1`` (segment, span) pairs, dividing ``selective_positions`` evenly among them."""
    split_points = (
        selective_positions[len(selective_positions) * i // (max_edits + 1)]
        for i in range(1, max_edits + 1)
    )
    return [
        (_spaced(item[start:end]), range(start, end))
        for start, end in pairwise([0, *split_points, len(item)])
    ]


class _SharedSegmentGroup:
    """Items that share a frequent segment, with their words in a single array for vectorized prefiltering."""

    def __init__(self, postings: list[tuple[int, int]], items: list[tuple]):
        _, token_lists, edit_limits = zip(
            *(items[item_index] for item_index, _ in postings)
        )
        lengths = np.array(list(map(len, token_lists)))
        self._places = postings
        self._numbers = {}
        self._words = np.array(
            [
                self._numbers.setdefault(word, len(self._numbers))
                for word in chain(*token_lists)
            ]
        )
        self._starts = lengths.cumsum() - lengths
        self._needed = lengths - edit_limits
        self._reach = max(lengths + edit_limits)

    def possible(self, tokens: list[str], end: int) -> list[tuple[int, int]]:
        """Return the postings of the items that have enough of their words near a hit to be match candidates."""
        in_window = np.zeros(len(self._numbers) + 1, np.int32)
        in_window[
            [
                self._numbers.get(word, -1)
                for word in tokens[max(end - self._reach, 0) : end + self._reach]
            ]
        ] = 1
        overlap_counts = np.add.reduceat(in_window[self._words], self._starts)
        return [self._places[i] for i in np.flatnonzero(overlap_counts >= self._needed)]


def _spaced(tokens: Sequence[str]) -> str:
    return f" {' '.join(tokens)} "


def _merged(windows: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows, given in ascending order, so that no word is verified twice for an item."""
    start, end = next(windows)
    for next_start, next_end in windows:
        if next_start > end:
            yield start, end
            start = next_start
        end = next_end
    yield start, end


def _shard_benchmark(benchmark: DataFrame, bytes_per_shard: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text") + 8)).first()
    num_shards = -(-(total_bytes or 1) // bytes_per_shard)
    return [
        items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        for shard_id in range(num_shards)
    ]


def _broadcast_shard(shard: DataFrame) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(list(map(tuple, shard.collect())))


def _with_matches(
    df: DataFrame, broadcast_items: Broadcast, config: MatchConfig
) -> DataFrame:
    def make_kernel() -> Kernel:
        index = ItemIndex(broadcast_items.value, config)
        return lambda batch: [list(map(index.search, batch.to_pylist()))]

    return with_text_columns(df, f"matches {_MATCHES_TYPE}", make_kernel)


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _matches_by_text(
    documents: DataFrame, shards: list[DataFrame], config: MatchConfig
) -> DataFrame:
    """Return the ``digest`` of each text that matches items in the shards, with its matches as ``earlier``."""
    spark = documents.sparkSession
    path = resolve_output_folder(spark, None, "benchmark_matches")
    for broadcast_items in map(_broadcast_shard, shards):
        shard_matches = _with_matches(
            documents.select("text"), broadcast_items, config
        ).filter("size(matches) > 0")
        shard_matches = shard_matches.select(
            _text_digest().alias("digest"), "matches"
        ).select("digest", F.explode("matches"))
        shard_matches.write.mode("append").parquet(path)
        broadcast_items.destroy()
    matches = spark.read.schema(shard_matches.schema).parquet(path).distinct()
    matches_by_digest = matches.groupBy("digest").agg(
        F.collect_list("col").alias("earlier")
    )
    return (
        F.broadcast(matches_by_digest)
        if matches.count() <= _MAX_BROADCAST_MATCHES
        else matches_by_digest
    )
