"""Vocabulary divergence between sources, computed from term counts with the MapReduce stripes pattern.

A stripe holds the statistics of one term in one language: its document frequency (``documents``) and its ``counts``
in the ``sources`` that use it. Tasks pre-aggregate their documents into stripes before the shuffle, so even a heavily
skewed term or source produces only one row per stripe, task and spill.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.tables import (
    broadcast_if_small,
    checkpoint_small_table,
    materialize_table,
    tune_for_texts,
)
from airledger.llm.texts import RaggedArray, slices, utf8_bytes, sanitize_text

PAIR, TERM = "pair", "term"

_STRIPE = pa.schema(
    {
        "lang": pa.string(),
        "term": pa.string(),
        "documents": pa.int64(),
        "sources": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
    }
)
STRIPE_SCHEMA = from_arrow_schema(_STRIPE)
_BLOCK_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["lang", "source", "part", "item"], pa.string())
    | {"value": pa.int64()}
)
_MAX_BROADCAST_LANGUAGES = 100_000
# Target number of input counts per output row of a block, subject to the block size limit.
_CELLS_PER_RESULT_ROW = 16


def build_term_stripes(
    documents: DataFrame, spill_bytes: int = 32 * 2**20
) -> DataFrame:
    """Build one merged stripe per ``lang`` and ``term`` from the full text of every document.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A null ``text``, ``lang`` or
    ``source`` is treated as empty, duplicate rows are each counted, and other columns are ignored. A task flushes its
    stripes when they reach about ``spill_bytes``, which does not affect the result.
    """
    tune_for_texts(documents.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for row_slice in slices(batch["text"]):
                partial_counts.append(_cells(batch[row_slice]))
                if sum(cells.nbytes for cells in partial_counts) > spill_bytes:
                    partial_counts = [_merge_partial_counts(partial_counts)]
                    # Flush unless merging freed half the buffer, as another merge would soon be needed.
                    if 2 * partial_counts[0].nbytes > spill_bytes:
                        yield from _cells_to_stripes(partial_counts.pop())
        if partial_counts:
            yield from _cells_to_stripes(_merge_partial_counts(partial_counts))

    texts = documents.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    return merge_stripes(texts.mapInArrow(aggregate_partition, STRIPE_SCHEMA))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Merge partial stripes from disjoint sets of documents into one stripe per ``lang`` and ``term``."""
    return (
        stripes.repartition("lang", "term")
        .selectExpr(
            "lang",
            "term",
            "documents",
            "posexplode(map_from_arrays(sources, counts)) as (place, source, n)",
        )
        .groupBy("lang", "term", "source")
        .agg(
            F.sum(F.expr("if(place = 0, documents, 0)")).alias("documents"),
            F.sum("n").alias("n"),
        )
        .groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("cells"),
        )
        .selectExpr(
            "lang", "term", "documents", "cells.source as sources", "cells.n as counts"
        )
    )


def _extract_terms(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms in order of occurrence, and the row index of each."""
    data, bounds = utf8_bytes(texts)
    in_term = ((data | 32) - ord("a") < 26) | (data >= 128)
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[bounds] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    term_bytes = data[in_term]
    term_bytes |= (term_bytes < 128).view(np.uint8) << 5
    offsets = np.append(0, np.cumsum(ends + 1 - starts)).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(term_bytes)
    )
    return terms.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
    )


def _cells(batch: pa.RecordBatch) -> pa.Table:
    """Count ``documents`` and occurrences ``n`` per language, term and source in a batch of complete documents."""
    terms, row_idx = _extract_terms(batch["text"])
    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in ("lang", "source")
    )
    _, group_rows, group_idx = np.unique(
        lang * len(batch) + source, return_index=True, return_inverse=True
    )
    postings, term_freqs = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(batch) + row_idx,
        return_counts=True,
    )
    cell_keys, cell_idx = np.unique(
        postings // len(batch) * len(group_rows) + group_idx[postings % len(batch)],
        return_inverse=True,
    )
    cell_rows = group_rows[cell_keys % len(group_rows)]
    return pa.table(
        {
            "lang": batch["lang"].take(cell_rows),
            "term": terms.dictionary.take(cell_keys // len(group_rows)),
            "source": batch["source"].take(cell_rows),
            "documents": np.bincount(cell_idx),
            "n": np.bincount(cell_idx, term_freqs).astype(np.int64),
        }
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    sums = grouped.aggregate([("documents", "sum"), ("n", "sum")])
    return sums.rename_columns({"documents_sum": "documents", "n_sum": "n"}).select(
        partial_counts[0].column_names
    )


def _cells_to_stripes(cells: pa.Table) -> list[pa.RecordBatch]:
    """Group cells into stripes. A document has one source, so per-source document frequencies can be summed."""
    grouped = cells.group_by(["lang", "term"], use_threads=False)
    stripes = grouped.aggregate(
        [("documents", "sum"), ("source", "list"), ("n", "list")]
    )
    reordered = stripes.select(
        ["lang", "term", "documents_sum", "source_list", "n_list"]
    )
    return reordered.rename_columns(_STRIPE.names).cast(_STRIPE).to_batches()


def compute_source_divergences(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    cells_per_block: int = 2**20,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by distance and its terms by overrepresentation.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents. A source with N
    occurrences of them gives each the scaled probability
    ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``, in exact integer arithmetic. The same formula
    applies to the language as a whole. The result has two values of ``part``:

    * ``pair``: ``item`` is another source in the language, and ``value`` the L1 distance between their distributions.
    * ``term``: ``item`` is one of the ``top_terms`` that the source uses, and ``value`` the amount by which its
      probability in the source exceeds that in the language.

    ``rank`` starts at 1 and orders by descending value, with ties broken by ``item`` in UTF-8 order. Sources without
    terms are included in the pairs, and all distances are 0 in a language with an empty vocabulary. See
    :func:`build_term_stripes` for null and duplicate handling. Each task processes a block of stripes with up to about
    ``cells_per_block`` counts, and emits only partial sums and the block's top terms. Counts are stored sparsely, so a
    long tail of small sources adds few blocks.
    """
    return compute_stripe_divergences(
        build_term_stripes(documents),
        select_source_groups(documents),
        min_documents,
        smoothing,
        top_terms,
        cells_per_block,
    )


def select_source_groups(documents: DataFrame) -> DataFrame:
    """Select the ``lang`` and ``source`` of every document, since stripes omit documents without terms."""
    return documents.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source"))
    )


def compute_stripe_divergences(
    merged_stripes: DataFrame,
    groups: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    cells_per_block: int = 2**20,
) -> DataFrame:
    """Compute the result of :func:`compute_source_divergences` from a corpus's merged stripes.

    ``groups`` is the output of :func:`select_source_groups` and may contain duplicates.
    """
    if smoothing < 1:
        raise ValueError(
            "Without smoothing, a source that uses no kept term would have no shares."
        )
    stripes = materialize_table(
        merged_stripes.where(F.col("documents") >= min_documents).hint("rebalance"),
        "stripes",
    )
    term_counts = stripes.selectExpr(
        "lang", "posexplode(map_from_arrays(sources, counts)) as (place, source, n)"
    )
    zero_counts = groups.select("lang", "source", F.lit(0).alias("n"))
    source_stats = checkpoint_small_table(
        term_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(
            F.sum("n").alias("total"),
            F.count("place").alias("cells"),
            F.expr("count_if(place = 0) as stripes_led"),
        )
    )
    max_result_rows = F.count("*") * (F.count("*") + top_terms)
    n_blocks = (
        F.sum("cells")
        / F.least(max_result_rows * _CELLS_PER_RESULT_ROW, F.lit(cells_per_block))
    ).cast("bigint") + 1
    lang_stats = broadcast_if_small(
        source_stats.groupBy("lang").agg(
            F.sum("stripes_led").alias("vocabulary"), n_blocks.alias("n_blocks")
        ),
        _MAX_BROADCAST_LANGUAGES,
    )
    blocks = stripes.join(lang_stats, "lang").withColumn(
        "block", F.pmod(F.xxhash64("term"), "n_blocks")
    )
    totals = source_stats.join(lang_stats, "lang").selectExpr(
        "*", "explode(sequence(0L, n_blocks - 1)) as block"
    )

    def compare_sources(block: pa.Table, source_totals: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_block_results(
                block.sort_by("term"), source_totals, smoothing, top_terms
            ),
            _BLOCK_RESULT_SCHEMA,
        )

    cogrouped = blocks.groupBy("lang", "block").cogroup(totals.groupBy("lang", "block"))
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        cogrouped.applyInArrow(compare_sources, from_arrow_schema(_BLOCK_RESULT_SCHEMA))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where((F.col("part") == PAIR) | (F.col("rank") <= top_terms))
    )


def shares(
    counts: np.ndarray, totals: np.ndarray, vocabulary: int, smoothing: int
) -> np.ndarray:
    """Return smoothed probabilities in parts per billion, plus one. Long division is exact up to 9e15 occurrences."""
    quotient, remainder = 0, counts + smoothing
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals + smoothing * vocabulary)
        quotient = quotient * 1000 + digits
    return quotient + 1


class _BlockProbabilities(NamedTuple):
    """Sparse per-source probabilities for a block of ``n_terms`` terms.

    For each source, ``terms`` holds the indices of its observed terms, ``used`` their probabilities, and ``unused``
    the default probability of any unseen term.
    """

    n_terms: int
    terms: RaggedArray
    used: RaggedArray
    unused: np.ndarray

    def distances(self) -> Iterator[np.ndarray]:
        """Yield each source's L1 distances to all sources, without building a dense source-by-term matrix.

        First assume that the other sources have no observed terms, so prefix sums over this source's sorted
        probabilities give all distances at once. Then apply corrections for the nonzero counts only.
        """
        default_probs = np.repeat(self.unused, self.terms.lengths)
        for term_idx, observed_probs, default_prob in zip(
            self.terms.rows(), self.used.rows(), self.unused
        ):
            probs = np.full(self.n_terms, default_prob)
            probs[term_idx] = observed_probs
            sorted_probs = np.sort(probs)
            aligned_probs = probs[self.terms.values]
            n_below = np.searchsorted(sorted_probs, self.unused)
            sums = _prefix_sums(sorted_probs)
            corrections = _prefix_sums(
                np.abs(aligned_probs - self.used.values)
                - np.abs(aligned_probs - default_probs)
            )[self.terms.bounds]
            yield self.unused * (2 * n_below - self.n_terms) + sums[-1] - 2 * sums[
                n_below
            ] + np.diff(corrections)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _compute_block_results(
    stripes: pa.Table, sources: pa.Table, smoothing: int, top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial distances and top terms for a block of one language's stripes, sorted by term."""
    lang = sources["lang"][0]
    totals = sources["total"].to_numpy()
    to_probs = partial(
        shares, vocabulary=sources["vocabulary"][0].as_py(), smoothing=smoothing
    )
    source_names = sources["source"].combine_chunks()
    terms = stripes["term"].combine_chunks()
    term_sources = stripes["sources"].combine_chunks()
    counts = stripes["counts"].combine_chunks().flatten().to_numpy()
    lang_probs = to_probs(
        np.diff(
            _prefix_sums(counts)[_prefix_sums(term_sources.value_lengths().to_numpy())]
        ),
        totals.sum(),
    )
    source_idx = pc.index_in(term_sources.flatten(), source_names).to_numpy()
    source_order = np.argsort(source_idx, kind="stable")
    lengths = np.bincount(source_idx, minlength=len(source_names))
    block = _BlockProbabilities(
        len(terms),
        RaggedArray.of_lengths(
            pc.list_parent_indices(term_sources).to_numpy()[source_order], lengths
        ),
        RaggedArray.of_lengths(
            to_probs(counts, totals[source_idx])[source_order], lengths
        ),
        to_probs(np.zeros_like(totals), totals),
    )
    for i, (term_idx, probs, distances) in enumerate(
        zip(block.terms.rows(), block.used.rows(), block.distances())
    ):
        other_idx = np.delete(np.arange(len(source_names)), i)
        excess = probs - lang_probs[term_idx]
        top_idx = np.argsort(-excess, kind="stable")[
            : min(top_terms, np.count_nonzero(excess > 0))
        ]
        for part, items, values in (
            (PAIR, source_names.take(other_idx), distances[other_idx]),
            (TERM, terms.take(term_idx[top_idx]), excess[top_idx]),
        ):
            keys = (pa.repeat(key, len(items)) for key in (lang, source_names[i], part))
            yield pa.record_batch(
                [*keys, items, pa.array(values)], schema=_BLOCK_RESULT_SCHEMA
            )
