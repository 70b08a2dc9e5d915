"""Window operators over series: change from the previous reading, ranks, snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.types import PERCENT_1DP


def change_from_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    previous: str = "previous",
    delta: str = "change",
    percent: str = "change_pct",
) -> DataFrame:
    """Add the previous observed value of ``value`` within ``keys``, its change and percent change.

    All three are NULL on the first row; the percent (one decimal, half away
    from zero) is NULL after a zero or NULL previous value.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    out = df.withColumn(previous, prev).withColumn(delta, F.col(value) - F.col(previous))
    ratio = F.try_divide(
        F.col(delta).cast("decimal(20,0)") * F.lit(100),
        F.nullif(F.col(previous), F.lit(0)).cast("decimal(20,0)"),
    )
    return out.withColumn(percent, F.round(ratio, 1).cast(PERCENT_1DP))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add the 1-based position of each row within ``group``; ties get distinct positions."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def nth_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The row at position ``n`` of each key under ``order``."""
    rank = "__position"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == n).drop(rank)


def rows_at_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the maximum of their key (ties and repeats kept)."""
    mx = "__max"
    w = Window.partitionBy(*keys)
    return df.withColumn(mx, F.max(col).over(w)).filter(F.col(col) == F.col(mx)).drop(mx)
