"""Runs of equal values along a history, and the gaps that a series of days leaves.

A window over a whole key sorts all its readings in one task. ``value_runs`` cuts every key into slices along its
order, for example days, and reduces each to its runs first; only those of a key then meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_runs(
    readings: DataFrame, key: Sequence[str], order: Sequence[Column], slice_by: Column, value: str, keep: Sequence[str], name: str = "seq"
) -> DataFrame:
    """The first reading of each longest run of equal ``value`` within ``key``, numbered from 1 as ``name``.

    ``order`` sorts a key's readings and ``slice_by`` must not fall along it; its NULLs come first. NULL is a value of
    its own. Repeated readings change nothing. Returns ``key``, ``name``, ``value`` and the columns ``keep``.
    """
    changed = lambda w: (F.row_number().over(w) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(w))
    inner = Window.partitionBy(*key, "__slice").orderBy(*order)
    sliced = readings.withColumn("__slice", slice_by).withColumns({"__at": F.row_number().over(inner), "__new": changed(inner)})
    starts = sliced.filter("__new").select(*key, value, *keep, "__slice", "__at")
    outer = Window.partitionBy(*key).orderBy(F.col("__slice").asc_nulls_first(), "__at")
    runs = starts.withColumn("__new", changed(outer)).filter("__new")
    return runs.select(*key, F.row_number().over(outer).cast("bigint").alias(name), value, *keep)


def missing_ranges(periods: DataFrame, observed: DataFrame, series: str, day: str) -> DataFrame:
    """The longest runs of days of each series' period that were not observed: ``series``, ``start`` and ``end``.

    ``periods`` holds one row per series with its first and last day, ``start`` and ``end``; one that ends before it
    starts has no days. ``observed`` holds ``series`` and ``day``. NULL names a series too. Days are compared with
    their neighbours, so a long gap costs no more than a short one.
    """
    none = F.lit(None).cast("date")
    edges = periods.filter(F.col("start") <= F.col("end")).select(
        series, F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1))).alias("__day"), F.col("start").alias("__from"), F.col("end").alias("__to")
    )
    days = edges.unionByName(observed.select(series, F.col(day).alias("__day"), none.alias("__from"), none.alias("__to")))
    whole = Window.partitionBy(series)
    inside = days.withColumns({"__from": F.max("__from").over(whole), "__to": F.max("__to").over(whole)}).filter(
        F.col("__day").between(F.date_sub("__from", 1), F.date_add("__to", 1))
    )
    following = F.lead("__day").over(whole.orderBy("__day"))
    gaps = inside.select(series, F.date_add("__day", 1).alias("start"), F.date_sub(following, 1).alias("end"))
    return gaps.filter(F.col("start") <= F.col("end"))
