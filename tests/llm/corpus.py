"""Small test corpora. All texts, including any credentials in them, are synthetic."""

from __future__ import annotations

import os
import random
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "trailing  ",
    "Leading letter after trailing spaces",
    "a  b \n\n c   d e  f\x1c g\x85 h",
    "it's <|endoftext|> we'll  <|endoftext|>x<|startoftext|>",
    "İSTANBUL ΣΑΣ é, ́x. 漢字かな 😀👩‍👩‍👧 \x00 ࢏1",
    "aaaaaaa !!!!!!!!! 1234567 ...,,,a.b,c",
    "x" * 5000,
]


def prose(seed: object, n_words: int = 100) -> str:
    """Generate seeded random words with no repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def with_words_changed(text: str, positions: list[int], prefix: str = "changed") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession,
    texts: list[str | None],
    doc_ids: list[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if doc_ids is None else doc_ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that expose name collisions and quoting bugs in a transformation."""
    return df.selectExpr(
        "*", *(f"'clash' as `{name}`" for name in (*names, "odd.name", "row"))
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def run_documents_sql(sql: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(sql))
