"""Proportional allocation of a group amount over its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.types import MONEY


def allocation(amount: Column, weight: Column, total_weight: Column) -> Column:
    """``round(amount * weight / total_weight, 2)``; NULL when the total is 0 or NULL.

    The product is held at four places and the total at two so the quotient
    keeps twelve places before rounding half away from zero. Leftover cents
    are not redistributed.
    """
    product = (amount.cast(MONEY) * weight.cast(MONEY)).cast("decimal(28,4)")
    total = total_weight.cast(MONEY)
    return F.round(F.try_divide(product, F.when(total != 0, total)), 2).cast(MONEY)


def allocate(df: DataFrame, group: list[str], amount: str, weight: str, name: str) -> DataFrame:
    """Add ``name`` = this row's share of ``amount`` by ``weight`` within ``group``.

    Used where rows of one group are already co-located (for example after a
    join on the group key), so the window adds no shuffle.
    """
    w = Window.partitionBy(*group)
    return df.withColumn(name, allocation(F.col(amount), F.col(weight), F.sum(weight).over(w)))
