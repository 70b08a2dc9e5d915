"""Plans over all versions, on small logs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerlake.operators.runs import missing_ranges, value_runs
from sellerlake.plans import history, refresh

LOG = "order_sn string, raw_data string, extraction_date date, loaded_at timestamp"


def at(day: int, hour: int = 12, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, day, hour)


def day(d: int, month: int = 3) -> dt.date:
    return dt.date(2026, month, d)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def orders(spark):
    """Order a is paid, sent, and read back from an old file; b has no status at first; c was never dated."""
    version = lambda sn, status, changed, loaded, extracted=None: (
        sn, json.dumps({"order_status": status} | ({"update_time": changed} if changed else {})), extracted, loaded
    )
    log = [
        version("a", "PAID", 100, at(1)), version("a", "PAID", 100, at(1)), version("a", "SHIPPED", 300, at(3), day(3)),
        version("a", "PAID", 200, at(3), day(2)), version("a", "PAID", "200", at(5)),
        version("b", None, None, at(2, 2)), ("b", "{}", None, at(3)), version("b", "PAID", 50, at(4)),
        version("c", "PAID", None, None),
    ]
    return spark.createDataFrame(log, LOG)


def test_statuses_in_turn(orders):
    assert rows(history.order_status_history(orders), "order_sn", "seq") == [
        ("a", 1, "PAID", at(1), at(3)), ("a", 2, "SHIPPED", at(3), at(5)), ("a", 3, "PAID", at(5), None),
        ("b", 1, None, at(2, 2), at(4)), ("b", 2, "PAID", at(4), None), ("c", 1, "PAID", None, None),
    ]


def test_orders_standing_in_each_status(orders):
    # 02:00 UTC on the 2nd is the evening of the 1st in the business zone.
    assert rows(history.orders_by_status_daily(orders), "dia", F.col("order_status").asc_nulls_first()) == [
        (day(1), None, 1), (day(1), "PAID", 1), (day(2), None, 1), (day(2), "PAID", 1), (day(3), None, 1), (day(3), "SHIPPED", 1),
        (day(4), "PAID", 1), (day(4), "SHIPPED", 1), (day(5), "PAID", 2),
    ]


def test_orders_shown_in_an_old_state(orders):
    epoch = dt.datetime(1970, 1, 1)
    assert rows(history.superseded_orders(orders), "order_sn") == [
        ("a", "PAID", epoch + dt.timedelta(seconds=200), "SHIPPED", epoch + dt.timedelta(seconds=300), at(3), True)
    ]


def test_settings_known_at_the_end_of_a_day(spark):
    setting = lambda budget, target: json.dumps(
        {"campaign_id": 7, "common_info": {"campaign_status": "ongoing", "campaign_budget": budget}} | ({"auto_bidding_info": {"roas_target": target}} if target else {})
    )
    log = [("x", setting(10, 2), None, at(2)), ("x", setting(20, None), None, at(4, 2)), ("x", setting(99, 9), None, None), ("x", setting(30, 3), None, at(6))]
    settings = spark.createDataFrame(log, LOG)
    days = spark.createDataFrame([(7, day(d), Decimal(d)) for d in (1, 2, 3, 4, 6)] + [(8, day(3), None)], "campaign_id long, data date, gasto decimal(18,2)")
    got = rows(history.campaign_days_with_past_settings(days, settings), "campaign_id", "data")
    ten, twenty = ("ongoing", Decimal(10), Decimal(2), at(2)), ("ongoing", Decimal(20), None, at(4, 2))
    known = {1: (None,) * 4, 2: ten, 3: twenty, 4: twenty, 6: ("ongoing", Decimal(30), Decimal(3), at(6))}
    assert got == [(7, day(d), Decimal(d), *known[d]) for d in known] + [(8, day(3), None, *(None,) * 4)]


def test_values_settle_at_the_last_change(spark):
    reading = lambda campaign, gmv, loaded: ("x", json.dumps({"campaign_id": campaign, "date_iso": "2026-03-01", "broad_gmv": gmv}), None, loaded)
    log = [
        reading(1, 0, at(1)), reading(1, "0.00", at(2)), reading(1, 0.0, at(9)),  # never changes
        reading(2, 5, at(2)), reading(2, 7.5, at(3)), reading(2, 5, at(4)), reading(2, "5.00", at(5)), reading(2, 8, None),  # left and reached again
        reading(3, None, at(1)), reading(3, None, at(1)),
    ]
    assert rows(history.attribution_settling(spark.createDataFrame(log, LOG)), "dias") == [(0, 2, Decimal(0), 2), (3, 1, Decimal(5), 3)]


def test_buyers_return_in_later_months(spark):
    # 01:00 UTC on 1 April is still March in the business zone.
    orders = [("a", at(1)), ("a", at(20)), ("a", at(1, 1, 4)), ("a", at(2, 12, 5)), ("b", at(3)), ("c", at(9, 12, 5)), (None, at(1)), ("d", None)]
    got = history.buyer_cohorts(spark.createDataFrame(orders, "buyer_username string, create_time timestamp"))
    assert rows(got, "coorte", "meses") == [(day(1), 0, 2, 2), (day(1), 2, 1, 2), (day(1, 5), 0, 1, 1)]


def test_missing_days_are_cut_into_slices(spark):
    shop = spark.createDataFrame([(day(1),), (day(2),), (day(9),)], "data date")
    days = spark.createDataFrame([(5, day(3)), (5, day(4)), (5, day(20)), (6, day(1)), (9, day(2)), (None, day(5))], "campaign_id long, data date")
    periods = spark.createDataFrame([(5, day(2), day(6)), (6, day(1), day(1)), (7, day(8), day(8)), (8, day(5), day(4))], "campaign_id long, start date, end date")
    got = rows(refresh.missing_day_slices(shop, days, periods, max_days=4), F.col("campaign_id").asc_nulls_first(), "inicio")
    assert got == [(None, day(3), day(6), 4), (None, day(7), day(8), 2), (5, day(2), day(2), 1), (5, day(5), day(6), 2), (7, day(8), day(8), 1)]


def test_runs_do_not_depend_on_the_slices(spark):
    readings = spark.createDataFrame([("k", i, v) for i, v in enumerate([1, 1, None, None, None, 1, 2, 2, 2, 2, 1])], "k string, t int, v int")
    for width in (1, 2, 3, 100):
        got = value_runs(readings, ["k"], [F.col("t")], F.floor(F.col("t") / width), "v", ["t"])
        assert rows(got, "seq") == [("k", 1, 1, 0), ("k", 2, None, 2), ("k", 3, 1, 5), ("k", 4, 2, 6), ("k", 5, 1, 10)]


def test_no_readings(spark):
    nothing = spark.createDataFrame([], LOG)
    for plan in (history.order_status_history, history.orders_by_status_daily, history.superseded_orders, history.attribution_settling):
        assert plan(nothing).count() == 0
    periods = spark.createDataFrame([], "s string, start date, end date")
    assert missing_ranges(periods, spark.createDataFrame([("a", day(1))], "s string, d date"), "s", "d").count() == 0
