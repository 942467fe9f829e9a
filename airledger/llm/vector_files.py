"""Read and write folders of compressed vectors, which can be decoded without the originals.

``codes`` is a Parquet table that replaces each vector with one byte per subvector. ``uncoded`` stores rows without a
valid vector unchanged. ``codebooks.json`` is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from airledger import folders
from airledger.llm.vector_codes import Quantiser


def write_compressed(vectors_df: DataFrame, quantiser: Quantiser, folder: str) -> None:
    """Write all rows to a new folder, replacing each valid ``embedding`` with its ``code`` and ``error``.

    Duplicate rows and all other columns are preserved, except existing ``code`` or ``error`` columns. Empty input
    produces a folder of empty tables.
    """
    vectors_df = vectors_df.drop("code", "error")
    quantiser.encode(vectors_df).drop("embedding").write.parquet(f"{folder}/codes")
    quantiser.unusable(vectors_df).write.parquet(f"{folder}/uncoded")
    codebooks = {
        "scale": quantiser.scale,
        "shape": quantiser.entries.shape,
        "entries": quantiser.entries.ravel().tolist(),
    }
    folders.write_text(
        vectors_df.sparkSession, f"{folder}/codebooks.json", json.dumps(codebooks)
    )


def read_quantiser(spark: SparkSession, folder: str) -> Quantiser:
    """Load a folder's codebooks, so that new vectors can be encoded with compatible codes."""
    codebooks = json.loads(folders.read_text(spark, f"{folder}/codebooks.json"))
    return Quantiser(
        np.array(codebooks["entries"], np.int64).reshape(codebooks["shape"]),
        codebooks["scale"],
    )


def read_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows, decoding ``embedding`` from ``code``. Rows with a null code keep their original embedding."""
    decoded_df = read_quantiser(spark, folder).decode(
        spark.read.parquet(f"{folder}/codes")
    )
    return decoded_df.unionByName(
        spark.read.parquet(f"{folder}/uncoded"), allowMissingColumns=True
    )
