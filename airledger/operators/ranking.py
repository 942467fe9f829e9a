"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 256


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key without shuffling all of a key's rows to one task.

    Up to ``windowGroupLimitThreshold``, Spark applies the group limit within each task before the
    shuffle. For larger ``n``, a first pass over salted keys has the same effect.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            input_df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, F.pmod(F.xxhash64(*df.columns), NUM_SALTS))
    return limit_per_group(df, *keys)
