"""Version selection within keys.

Bronze logs are append-only: every load adds a new version of an entity and
nothing is updated. These operators pick one version per key with a window
``row_number() == 1``, which Spark plans as a partial group limit before the
shuffle and a final one after it, so a key with millions of versions is cut to
one row per map task before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Newest load first; among versions of one load, the later extraction date,
# then the greater payload text, so the choice is deterministic.
def newest_version_first() -> list[Column]:
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("extraction_date").desc_nulls_last(),
        F.col("raw_data").desc_nulls_last(),
    ]


def top_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Keep the first ``n`` rows of each key under ``order`` (ties resolved by ``order`` only)."""
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n).drop(rank)


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the whole newest row per key (greatest load time, then date, then payload text)."""
    return top_per_key(df, keys, order or newest_version_first(), 1)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], arrival: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in arrival order (file, then position)."""
    return top_per_key(df, keys, [c.asc_nulls_last() for c in arrival], 1)


def sequence_number(df: DataFrame, entity: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add the 1-based chronological number of each row within its entity."""
    w = Window.partitionBy(*entity).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
