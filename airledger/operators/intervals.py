"""Range joins, as-of joins and date gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bin size of each grid, as a power of two. The coarsest grid covers any 32-bit range and any range of minutes.
GRID_BITS = (6, 12, 18, 24, 30)
_DAYS_PER_ROW = 365


def join_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    position: str,
    how: str = "inner",
) -> DataFrame:
    """Range-join intervals to points on ``keys`` and ``low <= position <= high`` (all integer columns).

    Uses an equi-join on bins to avoid comparing every pair within a key. Each interval is assigned to
    the finest grid whose bins are wider than it, so it overlaps at most two bins regardless of its
    length. Each point is replicated once per grid. With ``how="left"``, an interval also produces a
    null-padded row for each of its bins with no matching point; aggregates ignore those nulls.
    """
    length = F.col(high).cast("bigint") - F.col(low)
    grid = F.coalesce(
        *(F.when(length < 2**bits, bits) for bits in GRID_BITS[:-1]),
        F.lit(GRID_BITS[-1]),
    )
    bins = F.expr(
        f"sequence(shiftright(bigint(`{low}`), _grid), shiftright(bigint(`{high}`), _grid))"
    )
    interval_bins = intervals.withColumn("_grid", grid).withColumn(
        "_cell", F.explode_outer(F.when(length >= 0, bins))
    )
    point_bins = points.withColumn(
        "_grid", F.explode(F.lit(list(GRID_BITS)))
    ).withColumn("_cell", F.expr(f"shiftright(bigint(`{position}`), _grid)"))
    aliases = {name: f"_point_{name}" for name in (*keys, "_grid", "_cell")}
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    conditions.append(F.col(position).between(F.col(low), F.col(high)))
    return interval_bins.join(
        point_bins.withColumnsRenamed(aliases), conditions, how
    ).drop("_grid", "_cell", *aliases.values())


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from: str = "valid_from",
) -> DataFrame:
    """Add the other columns of the key's entry in ``history`` that was valid at each row's ``time``; else nulls.

    An entry is valid from its start until the next one's, and a null time on either side is the earliest of all. Only
    the history is sorted, and a row is compared with the entries of its key, which are meant to be few.
    """
    valid_to = (
        F.lead(valid_from)
        .over(Window.partitionBy(*keys).orderBy(valid_from))
        .alias("_until")
    )
    value_cols = history.drop(*keys, valid_from).columns
    versions = history.select(
        F.struct(*keys).alias("_key"),
        F.col(valid_from).alias("_from"),
        valid_to,
        *value_cols,
    )
    is_valid = F.expr(
        f"(_from is null or _from <= `{time_col}`) and (`{time_col}` >= _until) is not true"
    )
    return df.join(
        versions, (F.struct(*keys) == F.col("_key")) & is_valid, "left"
    ).drop("_key", "_from", "_until")


def fill_days(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add a row with null measures for each missing date between a key's first and last date.

    ``daily_df`` has one row per key and date, so the date range bounds the window size. Long gaps are split into
    one-year chunks and filled in parallel. ``is_first_day`` and ``is_last_day`` flag each key's boundary dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    measure_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    is_original = F.col("_day") == F.col(date_col)
    return (
        daily_df.withColumns(
            {
                "_before": F.lag(date_col).over(window),
                "_after": F.lead(date_col).over(window),
            }
        )
        .withColumn("_until", F.coalesce(F.date_sub("_after", 1), date_col))
        .withColumn(
            "_skipped",
            F.explode(
                F.sequence(
                    F.lit(0), F.datediff("_until", date_col), F.lit(_DAYS_PER_ROW)
                )
            ),
        )
        .withColumn("_from", F.date_add(date_col, F.col("_skipped")))
        .repartition(
            daily_df.sparkSession.sparkContext.defaultParallelism, *keys, "_from"
        )
        .withColumn(
            "_day",
            F.explode(
                F.sequence(
                    "_from", F.least("_until", F.date_add("_from", _DAYS_PER_ROW - 1))
                )
            ),
        )
        .select(
            *keys,
            F.col("_day").alias(date_col),
            *(F.when(is_original, F.col(name)).alias(name) for name in measure_cols),
            (is_original & F.isnull("_before")).alias("is_first_day"),
            F.isnull("_after").alias("is_last_day"),
        )
    )
