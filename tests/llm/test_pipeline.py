"""Tests that the packed output reflects every pipeline stage. The credential used here is fake."""

import pytest

import corpus_pipeline
from airledger.llm.queries import WORD_TOKENIZER
from airledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    reference_token_ids,
    prose,
    with_conflicting_columns,
    with_words_changed,
)


def _write(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("corpus"))


def test_only_clean_documents_are_packed(spark, tmp_path):
    texts = {
        1: prose(1, 200),
        2: with_words_changed(prose(1, 200), [100]),
        3: "too short",
        4: None,
        5: f"{prose(5)} {prose('item', 20)}",
        6: f"{prose(6)} password=made-up-for-the-test",
        7: prose(7, 3000),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    data_dir = _write(
        spark, tmp_path, documents=[*rows, rows[0]], benchmark=[(0, prose("item", 20))]
    )
    packed_lengths = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    expected_texts = {1: texts[1], 6: f"{prose(6)} password=[SECRET]", 7: texts[7]}
    token_ids = reference_token_ids(WORD_TOKENIZER, list(expected_texts.values()))
    assert dict(packed_lengths) == {
        doc_id: len(row) + 1 for doc_id, row in zip(expected_texts, token_ids)
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_row_and_schema(spark, no_rows, stage):
    clean_df = spark.createDataFrame(
        [(None, prose(0), None, None, len(prose(0)))], SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(
        clean_df, "kept", "matches", "secrets", "n_words"
    )
    result_df = stage(spark, docs_df, no_rows)
    assert (
        result_df.dtypes == docs_df.dtypes and result_df.collect() == docs_df.collect()
    )


def test_redacts_secret_at_end_of_long_text(spark, no_rows):
    prefix = f"{prose(0, 300_000)} password="
    docs_df = spark.createDataFrame(
        [(1, f"{prefix}made-up-for-the-test", None, None, None)], SCHEMAS["documents"]
    )
    (row,) = corpus_pipeline.redact(spark, docs_df, no_rows).collect()
    assert (row.text, row.n_chars) == (f"{prefix}[SECRET]", len(prefix) + 8)


def test_empty_corpus_returns_no_chunks(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).collect() == []
