"""The re-read window of the daily order load.

Orders change for weeks after they are placed (payment, shipping,
settlement), so every run re-reads the orders created in the last N whole
business days, and a backfill re-reads an explicit date range. Business days
here use the extraction's fixed UTC-3 offset. The window is a filter on the
payload's creation time: a pure map step that keeps repeated rows as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import EXTRACTION_OFFSET, instant, midnight_at_offset
from sellerlake.functions.json import json_value, parsed
from sellerlake.operators.runs import missing_ranges


def window_bounds(
    as_of: dt.date | None = None,
    days: int = 30,
    start: dt.date | None = None,
    end: dt.date | None = None,
    offset: str = EXTRACTION_OFFSET,
) -> tuple[dt.datetime, dt.datetime]:
    """The half-open UTC interval of creation times a run re-reads.

    Without ``start``/``end``: the ``days`` whole business days ending the day
    before ``as_of``. With them: ``start`` to ``end`` inclusive, which must
    lie before ``as_of`` when that is given.
    """
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("a backfill needs both start and end")
        if start > end:
            raise ValueError(f"backfill start {start} is after its end {end}")
        if as_of is not None and end >= as_of:
            raise ValueError(f"backfill end {end} is not before the run date {as_of}")
        return midnight_at_offset(start, offset), midnight_at_offset(end + dt.timedelta(days=1), offset)
    if as_of is None:
        raise ValueError("a rolling window needs the run date")
    if days < 1:
        raise ValueError("the window needs at least one day")
    return midnight_at_offset(as_of - dt.timedelta(days=days), offset), midnight_at_offset(as_of, offset)


def refresh_window(
    order_bronze: DataFrame,
    as_of: dt.date | None = None,
    days: int = 30,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Bronze order rows whose payload ``create_time`` lies in the re-read window, unchanged."""
    low, high = window_bounds(as_of, days, start, end)
    created = json_value(parsed("raw_data"), "$.create_time", "epoch")
    return order_bronze.filter((created >= instant(low)) & (created < instant(high)))


def slice_date_ranges(ranges: DataFrame, max_days: int, start: str = "start", end: str = "end") -> DataFrame:
    """Cut each inclusive date range into consecutive slices of at most ``max_days`` days.

    The extraction asks the marketplace for at most 15 days of orders or 30
    days of ads per call. Returns the input columns plus ``slice_start`` and
    ``slice_end`` (inclusive); a reversed range gives no slice.
    """
    if max_days < 1:
        raise ValueError("a slice needs at least one day")
    valid = ranges.filter(F.col(start) <= F.col(end))
    starts = F.sequence(F.col(start), F.col(end), F.make_interval(days=F.lit(max_days)))
    out = valid.select("*", F.explode(starts).alias("slice_start"))
    return out.withColumn("slice_end", F.least(F.date_add("slice_start", max_days - 1), F.col(end)))


def missing_day_slices(shop_days: DataFrame, campaign_days: DataFrame, campaign_periods: DataFrame, max_days: int) -> DataFrame:
    """The days missing from the ad series, cut into windows short enough to fetch: ``campaign_id, inicio, fim, dias``.

    The shop's series (``campaign_id`` NULL) is expected from its first day to its last, a campaign's over the days
    of its row in ``campaign_periods`` (``campaign_id, start, end``).
    """
    shop = F.lit(None).cast("bigint").alias("campaign_id")
    periods = campaign_periods.unionByName(shop_days.agg(F.min("data").alias("start"), F.max("data").alias("end")).select(shop, "start", "end"))
    observed = campaign_days.select("campaign_id", "data").filter("campaign_id is not null").unionByName(shop_days.select(shop, "data"))
    slices = slice_date_ranges(missing_ranges(periods, observed, "campaign_id", "data"), max_days)
    return slices.select(
        "campaign_id", F.col("slice_start").alias("inicio"), F.col("slice_end").alias("fim"),
        (F.date_diff("slice_end", "slice_start") + 1).alias("dias"),
    )
