"""Corpus jobs that run each operator on a full table with production settings and return a row-level report."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import fixity, packing, secret_scan
from airledger.llm.decontamination import with_contamination
from airledger.llm.histogram_packing import (
    PackingResult,
    WindowConfig,
    pack_by_histogram,
)
from airledger.llm.html_extraction import with_main_text
from airledger.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from airledger.llm.quality_classifier import score_quality
from airledger.llm.quality_rules import evaluate_quality
from airledger.llm.source_divergence import compute_source_divergences
from airledger.llm.stripe_files import compute_shard_divergences, write_shard
from airledger.llm.tables import broadcast_if_small, read_corpus, materialize_table
from airledger.llm.token_counts import with_token_counts
from airledger.llm.token_files import read_token_files, write_token_files
from airledger.llm.vector_codes import train_quantiser
from airledger.llm.vector_files import read_compressed, write_compressed
from airledger.llm.warc import read_warc, write_warc
from airledger.session import resolve_output_folder, resolve_shared_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
_MAX_BROADCAST_LABELS = 1_000_000


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets of credentials in each document. Secret values are never included.

    Offsets cover the full match, so an assignment spans from its name to the end of its value.
    """

    def to_sortable_span(span: Column) -> Column:
        rank = F.array_position(
            F.lit([*secret_scan.RULES, secret_scan.LEARNED_KIND]), span.kind
        )
        return F.struct(
            span.match_start,
            rank,
            F.concat_ws(":", span.kind, span.match_start, span.end).alias("text"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["text"], ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_corpus(spark, data_dir, "documents")
    rule_spans = F.filter("secrets", lambda span: span.kind != secret_scan.LEARNED_KIND)
    return secret_scan.with_secrets(
        documents, secret_scan.learn_corpus_formats(documents)
    ).select(
        "doc_id",
        *map(count_secrets, secret_scan.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.LEARNED_KIND),
        F.array_max("secrets.evidence").alias("max_evidence"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document with the quality classifier. Labels of the 20% ``held_out`` split are not used."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    positive_labels = read_corpus(spark, data_dir, "labels").filter(
        ~is_held_out & (F.col("quality") == 1)
    )
    scored = score_quality(read_corpus(spark, data_dir, "documents"), positive_labels)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "prior",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules", "certified"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Chunk and pack the given documents with the production tokenizer and sequence length."""
    return packing.pack_chunks(
        packing.chunk_documents(documents, WORD_TOKENIZER, SEQUENCE_TOKENS, end_id=0),
        SEQUENCE_TOKENS,
    )


def histogram_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in histogram-packed sequences, which need almost no padding."""
    return _build_histogram_packing(spark, data_dir).pieces()


def sequence_export(
    spark: SparkSession, data_dir: str, target: str | None = None, pad_id: int = 0
) -> DataFrame:
    """Write the corpus as packed training sequences, padded and with segment and position ids, and return them."""
    folder = resolve_output_folder(spark, target, "sequences")
    inputs = _build_histogram_packing(spark, data_dir).model_inputs(pad_id)
    inputs.write.parquet(folder, compression="zstd")
    return spark.read.schema(inputs.schema).parquet(folder)


def _build_histogram_packing(spark: SparkSession, data_dir: str) -> PackingResult:
    documents = read_corpus(spark, data_dir, "documents")
    return pack_by_histogram(
        documents, WORD_TOKENIZER, end_id=1, windows=WindowConfig(SEQUENCE_TOKENS)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's distance from the other sources and its overrepresented terms, per language."""
    return compute_source_divergences(read_corpus(spark, data_dir, "documents"))


def stripe_export(
    spark: SparkSession, data_dir: str, target: str | None = None, *, shard: str
) -> DataFrame:
    """Write the documents' term stripes as one shard of a larger corpus and return each term's document frequency."""
    stripes = write_shard(
        read_corpus(spark, data_dir, "documents"),
        resolve_output_folder(spark, target, "shards"),
        shard,
    )
    return stripes.select("lang", "term", "documents")


def shard_divergence(
    spark: SparkSession, data_dir: str, shards: str | None = None
) -> DataFrame:
    """Compute source divergence over all shards exported to ``data_dir``, or only the comma-separated ``shards``."""
    return compute_shard_divergences(
        spark, data_dir, None if shards is None else shards.split(",")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte code, its quantisation error, its label's total error and a codebook hash."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    quantiser = train_quantiser(vectors)
    encoded = materialize_table(
        quantiser.encode(vectors).select("vec_id", "label", "code", "error"),
        "vector_codes",
    )
    label_errors = encoded.groupBy(F.col("label").alias("of_label")).agg(
        F.sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantiser.entries.ravel())).encode()
    ).hexdigest()
    return encoded.join(
        broadcast_if_small(label_errors, _MAX_BROADCAST_LABELS),
        F.expr("label <=> of_label"),
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def vector_export(
    spark: SparkSession, data_dir: str, target: str | None = None, rounds: int = 2
) -> DataFrame:
    """Write the quantised embeddings and their codebooks, and return the reconstructed vectors."""
    folder = resolve_output_folder(spark, target, "vectors")
    vectors = read_corpus(spark, data_dir, "embeddings")
    write_compressed(vectors, train_quantiser(vectors, rounds=rounds), folder)
    return read_compressed(spark, folder)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return with_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Return each document's byte and token counts, flagging those with more than ``limit`` tokens."""
    counts = with_token_counts(
        read_corpus(spark, data_dir, "documents"), BYTE_TOKENIZER
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids and return one row per document decoded from those files."""
    folder = resolve_output_folder(spark, target, "token_files")
    write_token_files(
        read_corpus(spark, data_dir, "documents"), folder, BYTE_TOKENIZER, end_id=2
    )
    return read_token_files(spark, folder, with_ids=False)


def duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and matched benchmark items with word edit distances."""
    checked = with_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return checked.selectExpr(
        "doc_id", "contaminated", "bigint(size(matches)) as n_matches", "matches"
    )


def warc_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files and return the location of each record."""
    folder = resolve_output_folder(spark, target, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), [folder])
    return read_warc(spark, folder).drop("html")


def warc_audit(spark: SparkSession, data_dir: str, *, replica: str) -> DataFrame:
    """Compare the WARC files under ``data_dir`` against a replica and locate any corruption."""
    return fixity.audit_replicas(
        fixity.merkle_trees(spark, data_dir), fixity.merkle_trees(spark, replica)
    )


def archive_and_audit(
    pages: DataFrame, replicate: Callable[[str, str], None], target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, copy the folder with ``replicate(source, replica)``, and audit the replica."""
    spark = pages.sparkSession
    folder = resolve_shared_path(spark, resolve_output_folder(spark, target, "warc"))
    write_warc(pages, [f"{folder}/first"])
    replicate(f"{folder}/first", f"{folder}/second")
    return warc_audit(spark, f"{folder}/first", replica=f"{folder}/second")


JOBS = (
    secret_spans,
    quality_scores,
    quality_verdicts,
    packed_pieces,
    histogram_packed_pieces,
    sequence_export,
    source_divergence,
    stripe_export,
    shard_divergence,
    vector_codes,
    vector_export,
    page_texts,
    token_counts,
    token_file_index,
    duplicate_groups,
    benchmark_leaks,
    warc_export,
    warc_audit,
)
