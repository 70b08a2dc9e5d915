"""Row numbers within groups that stay parallel when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group in one task. ``ordinal_within`` cuts every
group into slices along its order, for example days, numbers each slice on its own and adds the rows of the
slices before it, which come from a grouped count. One plan serves groups of all sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(
    df: DataFrame, group: Sequence[str], slice_by: Column, order: Sequence[Column], name: str
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order``.

    ``slice_by`` must not fall along ``order``; its NULLs belong last. ``order`` must be a total order within
    each group (end it with a unique column) for the numbers to be deterministic. Rows whose group columns are
    NULL are numbered together.
    """
    cut = df.withColumn("__slice", slice_by)
    before = Window.partitionBy(*group).orderBy(F.col("__slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*group, "__slice").count().select(
        *[F.col(g).alias(f"__{g}") for g in group],
        F.col("__slice").alias("__at"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"),
    )
    same = F.col("__slice").eqNullSafe(F.col("__at"))
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy(*group, "__slice").orderBy(*order)
    numbered = cut.withColumn("__local", F.row_number().over(within)).join(offsets, same)
    return numbered.select(*df.columns, (F.col("__local") + F.col("__offset")).cast("int").alias(name))
