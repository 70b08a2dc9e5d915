"""Backward as-of join against an effective-dated history.

A history row (key, effective_from, value) is in force from its date until the
next date of the same key. Each fact row gets the history row in force on its
date, or NULLs when none is. The history is first reduced to one row per key
and date (the tie-break decides between same-day corrections), then turned
into half-open intervals with ``lead``, so the join is an equi-join on the key
with a range condition: every fact row matches at most one interval and no
candidate rows are fanned out and ranked.

The history side is small per key; adaptive execution broadcasts it when its
measured size allows, and otherwise splits a hot key's fact partition while
replicating that key's few intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.operators.dedup import top_per_key


def effective_intervals(
    history: DataFrame, key: str, effective_from: str, tiebreak: Sequence[Column]
) -> DataFrame:
    """One row per key and start date with ``__valid_to`` = the key's next start date."""
    clean = history.filter(F.col(key).isNotNull() & F.col(effective_from).isNotNull())
    one_per_day = top_per_key(clean, [key, effective_from], tiebreak, 1)
    w = Window.partitionBy(key).orderBy(effective_from)
    return one_per_day.withColumn("__valid_to", F.lead(effective_from).over(w))


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: Column,
    fact_at: Column,
    key: str,
    effective_from: str,
    tiebreak: Sequence[Column],
    select: Sequence[str],
) -> DataFrame:
    """Left join each fact to the history row in force at ``fact_at`` (inclusive start).

    ``select`` names the history columns to attach; facts keep their row count.
    """
    intervals = effective_intervals(history, key, effective_from, tiebreak).select(
        F.col(key).alias("__h_key"),
        F.col(effective_from).alias("__h_from"),
        F.col("__valid_to").alias("__h_to"),
        *[F.col(c).alias(f"__h_{c}") for c in select],
    )
    cond = (
        (fact_key == F.col("__h_key"))
        & (fact_at >= F.col("__h_from"))
        & (F.col("__h_to").isNull() | (fact_at < F.col("__h_to")))
    )
    joined = facts.join(intervals, cond, "left")
    return joined.select(
        *[F.col(c) for c in facts.columns], *[F.col(f"__h_{c}").alias(c) for c in select]
    )
